WITH summary AS (
    SELECT stop_id,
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
    GROUP BY stop_id
)
SELECT *,
       greatest(10, round(100 - 9 * p90_drift_minutes::DECIMAL(24, 6)))::INT AS eta_trust_score,
       ceil(p90_drift_minutes)::INT AS suggested_buffer_minutes,
       CASE WHEN p90_drift_minutes <= 2 THEN 'High trust'
            WHEN p90_drift_minutes <= 5 THEN 'Medium trust' ELSE 'Low trust' END AS eta_trust_label,
       CASE WHEN p90_drift_minutes <= 2 THEN 'Safe to trust'
            WHEN p90_drift_minutes <= 5 THEN 'Keep checking' ELSE 'Add buffer' END AS student_guidance,
       TIMESTAMPTZ '2025-03-21 06:00:00+00' AS score_computed_at
FROM summary
