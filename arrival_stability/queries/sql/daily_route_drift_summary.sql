WITH summary AS (
    SELECT first_ingestion_date AS service_date, route_id, route_short_name,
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
    GROUP BY ALL
)
SELECT DISTINCT service_date, route_id, route_short_name,
       coalesce(route_group_name, route_short_name) AS route_group_name,
       coalesce(hex_color, '808285') AS hex_color,
       coalesce(text_hex_color, 'ffffff') AS text_hex_color,
       summary.* EXCLUDE (service_date, route_id, route_short_name)
FROM summary LEFT JOIN route_colors USING (route_short_name)
