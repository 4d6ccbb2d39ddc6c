WITH summary AS (
    SELECT route_id, route_short_name, stop_id,
           max(COLUMNS('^(stop_(name|display_name|group_.*)|boarding_point_.*)$')),
           count(*) AS observed_trip_count,
           sum(drift_seconds) / (60 * count(*)) AS avg_drift_minutes,
           quantile_disc(drift_minutes, 0.5) AS p50_drift_minutes,
           quantile_disc(drift_minutes, 0.9) AS p90_drift_minutes,
           avg(update_count) AS avg_update_count,
           avg(monotonicity_violation_count) AS avg_monotonicity_violation_count
    FROM ${named_series}
    GROUP BY route_id, route_short_name, stop_id
)
SELECT *,
       greatest(10, round(100 - 9 * p90_drift_minutes::DECIMAL(24, 6)))::INT AS eta_trust_score,
       ceil(p90_drift_minutes)::INT AS suggested_buffer_minutes,
       CASE WHEN p90_drift_minutes <= 2 THEN 'High trust'
            WHEN p90_drift_minutes <= 5 THEN 'Medium trust' ELSE 'Low trust' END AS eta_trust_label,
       TIMESTAMPTZ '2025-03-21 06:00:00+00' AS score_computed_at
FROM summary
