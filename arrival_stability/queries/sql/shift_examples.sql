-- The models' examples, with the remaining shift also in signed form.
WITH numbered AS (
    SELECT stop_id, trip_id, route_short_name,
           row_number() OVER trip::INT AS snapshot_number,
           count(*) OVER trip AS snapshot_count,
           ingestion_timestamp,
           (estimate_second - fetch_second) / 60 AS time_to_departure_minutes,
           (estimate_second - schedule_second) / 60 AS current_offset_minutes,
           minutestilldeparture AS minutes_till_departure,
           coalesce(isrealtime, false)::INT AS is_real_time_flag,
           hour(timezone('UTC', ingestion_timestamp))::INT AS hour_of_day,
           (dayofweek(timezone('UTC', ingestion_timestamp)) + 1)::INT AS day_of_week,
           (last_value(estimate_second) OVER trip - estimate_second) / 60 AS actual_shift_minutes
    FROM ${complete_snapshots}
    WHERE route_short_name IS NOT NULL
    WINDOW trip AS (
        PARTITION BY stop_id, trip_id, route_short_name
        ORDER BY ingestion_timestamp, estimateddeparture, scheduleddeparture, run_id, minutestilldeparture,
                 coalesce(isrealtime, false)
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT *, abs(actual_shift_minutes) AS remaining_eta_shift_minutes,
       (remaining_eta_shift_minutes >= 3)::INT AS will_shift_3plus_minutes
FROM numbered
WHERE snapshot_count >= 3 AND snapshot_number < snapshot_count AND isfinite(minutes_till_departure)
