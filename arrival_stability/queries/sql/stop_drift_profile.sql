SELECT row_number() OVER (ORDER BY p90_drift_minutes DESC, stop_id, stop_name) AS sort_rank, *
FROM (
    SELECT stop_id, stop_name, count(*) AS observed_trips, avg(drift_minutes) AS avg_drift_minutes,
           quantile_disc(drift_minutes, 0.9) AS p90_drift_minutes
    FROM ${departure_drift_metrics}
    GROUP BY ALL
    HAVING count(*) >= 2
)
