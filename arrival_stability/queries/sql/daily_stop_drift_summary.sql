SELECT first_ingestion_date AS service_date, stop_id,
       max(COLUMNS('^(stop_(name|display_name|group_.*)|boarding_point_.*|stop_(code|city|l.*)|is_station)$')),
       count(*) AS observed_trip_count,
       avg(drift_minutes) AS avg_drift_minutes,
       quantile_disc(drift_minutes, 0.5) AS p50_drift_minutes,
       quantile_disc(drift_minutes, 0.9) AS p90_drift_minutes,
       quantile_disc(drift_minutes, 0.95) AS p95_drift_minutes,
       avg(update_count) AS avg_update_count,
       avg(monotonicity_violation_count) AS avg_monotonicity_violation_count,
       avg((drift_minutes >= 2)::INT) AS pct_trips_drift_ge_2_min,
       avg((drift_minutes >= 5)::INT) AS pct_trips_drift_ge_5_min,
       avg((drift_minutes >= 10)::INT) AS pct_trips_drift_ge_10_min
FROM ${departure_drift_metrics}
GROUP BY first_ingestion_date, stop_id
