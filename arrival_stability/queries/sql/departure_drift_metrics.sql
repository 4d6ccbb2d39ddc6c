WITH steps AS (
    SELECT *,
           (estimate_second - schedule_second) / 60 AS offset_minutes,
           (estimate_second - fetch_second) / 60 AS lead_minutes,
           estimate_second - lag(estimate_second) OVER series AS step,
           estimateddeparture < lag(estimateddeparture) OVER series AS is_reversal,
           row_number() OVER series AS place
    FROM (SELECT DISTINCT * FROM ${complete_snapshots})
    WINDOW series AS (
        PARTITION BY stop_id, trip_id, route_id, route_short_name
        ORDER BY ingestion_timestamp, estimateddeparture, scheduleddeparture
    )
)
SELECT sha256(concat(min(ingestion_date), '||', stop_id, '||', trip_id, '||', route_id, '||', route_short_name))
           AS metric_key,
       min(ingestion_date) AS first_ingestion_date,
       max(ingestion_date) AS last_ingestion_date,
       stop_id,
       max(COLUMNS('^(stop_(name|display_name|group_.*)|boarding_point_.*|stop_(code|city|l.*)|is_station)$')),
       trip_id, route_id, route_short_name,
       arg_min(scheduleddeparture, place) AS scheduled_departure,
       min(ingestion_timestamp) AS first_ingestion_timestamp,
       max(ingestion_timestamp) AS last_ingestion_timestamp,
       arg_min(estimateddeparture, place) AS first_estimated_departure,
       arg_max(estimateddeparture, place) AS last_estimated_departure,
       min(estimateddeparture) AS min_estimated_departure,
       max(estimateddeparture) AS max_estimated_departure,
       avg(offset_minutes) AS avg_estimate_offset_minutes,
       min(offset_minutes) AS min_estimate_offset_minutes,
       max(offset_minutes) AS max_estimate_offset_minutes,
       (max(estimate_second) - min(estimate_second)) / 60 AS drift_minutes,
       (arg_max(estimate_second, place) - arg_min(estimate_second, place)) / 60 AS net_drift_minutes,
       count(*) AS update_count,
       count(*) FILTER (is_reversal) AS monotonicity_violation_count,
       greatest(max(step), 0) / 60 AS max_forward_jump_minutes,
       greatest(max(-step), 0) / 60 AS max_backward_jump_minutes,
       sum(abs(step)) / 60 AS absolute_eta_movement_minutes,
       stddev_samp(offset_minutes) AS prediction_volatility_minutes,
       avg(lead_minutes) AS avg_time_to_departure_minutes,
       min(lead_minutes) AS min_time_to_departure_minutes,
       max(lead_minutes) AS max_time_to_departure_minutes,
       TIMESTAMPTZ '2025-03-21 06:00:00+00' AS metric_computed_at
FROM steps
GROUP BY stop_id, trip_id, route_id, route_short_name
HAVING count(*) >= 2
