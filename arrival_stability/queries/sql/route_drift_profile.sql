SELECT row_number() OVER (ORDER BY p90_drift_minutes DESC, route_short_name) AS sort_rank, *
FROM (
    SELECT route_short_name, count(*) AS observed_trips, avg(drift_minutes) AS avg_drift_minutes,
           quantile_disc(drift_minutes, 0.5) AS p50_drift_minutes,
           quantile_disc(drift_minutes, 0.9) AS p90_drift_minutes,
           avg(update_count) AS avg_update_count
    FROM ${named_series}
    GROUP BY ALL
    HAVING count(*) >= 2
)
