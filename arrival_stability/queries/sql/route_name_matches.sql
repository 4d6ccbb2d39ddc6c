-- The score of every route id and name, with the colours and the length of its best-matching group.
WITH summary AS (
    SELECT route_id, route_short_name,
           count(*) AS observed_trip_count,
           avg(drift_minutes) AS avg_drift_minutes,
           quantile_disc(drift_minutes, 0.5) AS p50_drift_minutes,
           quantile_disc(drift_minutes, 0.9) AS p90_drift_minutes,
           quantile_disc(drift_minutes, 0.95) AS p95_drift_minutes,
           avg(update_count) AS avg_update_count,
           avg(monotonicity_violation_count) AS avg_monotonicity_violation_count,
           avg((drift_minutes >= 2)::INT) AS pct_trips_drift_ge_2_min,
           avg((drift_minutes >= 5)::INT) AS pct_trips_drift_ge_5_min,
           avg((drift_minutes >= 10)::INT) AS pct_trips_drift_ge_10_min,
           avg(net_drift_minutes) AS avg_net_drift_minutes,
           avg((net_drift_minutes > 0)::INT) AS pct_trips_ran_late,
           avg((net_drift_minutes < 0)::INT) AS pct_trips_ran_early
    FROM ${named_series}
    GROUP BY ALL
)
SELECT route_id, summary.route_short_name,
       coalesce(colors.route_group_name, summary.route_short_name) AS route_group_name,
       coalesce(colors.hex_color, '808285') AS hex_color,
       coalesce(colors.text_hex_color, 'ffffff') AS text_hex_color,
       summary.* EXCLUDE (route_id, route_short_name, avg_net_drift_minutes, pct_trips_ran_late, pct_trips_ran_early),
       greatest(10, round(100 - 9 * p90_drift_minutes::DECIMAL(24, 6)))::INT AS eta_trust_score,
       ceil(p90_drift_minutes)::INT AS suggested_buffer_minutes,
       CASE WHEN p90_drift_minutes <= 2 THEN 'High trust'
            WHEN p90_drift_minutes <= 5 THEN 'Medium trust' ELSE 'Low trust' END AS eta_trust_label,
       CASE WHEN p90_drift_minutes <= 2 THEN 'Safe to trust'
            WHEN p90_drift_minutes <= 5 THEN 'Keep checking' ELSE 'Add buffer' END AS student_guidance,
       avg_net_drift_minutes, pct_trips_ran_late, pct_trips_ran_early,
       coalesce(length(colors.route_group_name), 0) AS match_length
FROM summary
LEFT JOIN route_colors AS colors ON contains(upper(summary.route_short_name), upper(colors.route_group_name))
QUALIFY row_number() OVER (
    PARTITION BY route_id, summary.route_short_name
    ORDER BY match_length DESC, colors.route_group_name, colors.hex_color, colors.text_hex_color
) = 1
