WITH steps AS (
    SELECT *,
           (estimate_second - schedule_second) / 60 AS offset_minutes,
           (estimate_second - fetch_second) / 60 AS lead_minutes,
           estimate_second - lag(estimate_second) OVER series AS step,
           row_number() OVER series AS place
    FROM ${complete_snapshots}
    WINDOW series AS (
        PARTITION BY stop_id, trip_id, route_id, route_short_name
        ORDER BY ingestion_timestamp, estimateddeparture, scheduleddeparture, stop_name
    )
)
SELECT stop_id, arg_min(stop_name, place) AS stop_name, trip_id, route_id, route_short_name,
       arg_min(scheduleddeparture, place) AS scheduleddeparture,
       min(ingestion_timestamp) AS first_ingestion_timestamp,
       max(ingestion_timestamp) AS last_ingestion_timestamp,
       arg_min(estimateddeparture, place) AS first_estimateddeparture,
       arg_max(estimateddeparture, place) AS last_estimateddeparture,
       min(estimateddeparture) AS min_estimateddeparture,
       max(estimateddeparture) AS max_estimateddeparture,
       avg(offset_minutes) AS avg_estimate_offset_minutes,
       min(offset_minutes) AS min_estimate_offset_minutes,
       max(offset_minutes) AS max_estimate_offset_minutes,
       (max(estimate_second) - min(estimate_second)) / 60 AS drift_minutes,
       count(*) AS update_count,
       count(*) FILTER (step < 0) AS monotonicity_violation_count,
       greatest(max(step), 0) / 60 AS max_forward_jump_minutes,
       greatest(max(-step), 0) / 60 AS max_backward_jump_minutes,
       avg(lead_minutes) AS avg_time_to_departure_minutes,
       min(lead_minutes) AS min_time_to_departure_minutes,
       max(lead_minutes) AS max_time_to_departure_minutes,
       TIMESTAMPTZ '2025-03-21 06:00:00+00' AS metric_computed_at
FROM steps
GROUP BY stop_id, trip_id, route_id, route_short_name
HAVING count(*) >= 2
