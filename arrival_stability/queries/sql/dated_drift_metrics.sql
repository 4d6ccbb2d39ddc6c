WITH sightings AS (
    SELECT DISTINCT stop_id, trip_id, route_id, route_short_name, scheduled_date,
           ingestion_timestamp, estimateddeparture, scheduleddeparture, estimate_second
    FROM ${complete_snapshots}
),
steps AS (
    SELECT *, estimate_second - lag(estimate_second) OVER series AS step, row_number() OVER series AS place
    FROM sightings
    WINDOW series AS (
        PARTITION BY stop_id, trip_id, route_id, route_short_name, scheduled_date
        ORDER BY ingestion_timestamp, estimateddeparture, scheduleddeparture
    )
)
SELECT stop_id, trip_id, route_id, route_short_name, scheduled_date,
       arg_min(scheduleddeparture, place) AS scheduled_departure,
       count(*) AS update_count,
       (max(estimate_second) - min(estimate_second)) / 60 AS drift_minutes,
       sum(step) / 60 AS net_drift_minutes,
       sum(abs(step)) / 60 AS absolute_eta_movement_minutes,
       count(*) FILTER (step < 0) AS monotonicity_violation_count
FROM steps
GROUP BY ALL
HAVING count(*) >= 2
