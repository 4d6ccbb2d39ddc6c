WITH lags AS (
    SELECT ingestion_date, (floor(epoch(stored_at)) - floor(epoch(ingestion_timestamp))) / 60 AS lag
    FROM raw_departure_snapshots
    LEFT JOIN (SELECT run_id, min(stored_at) AS stored_at FROM raw_commits GROUP BY run_id) USING (run_id)
)
SELECT ingestion_date, count(*) AS raw_rows, count(*) - count(lag) AS unlogged_rows,
       list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS p50_lag_minutes,
       list(lag ORDER BY lag)[(99 * count(lag) + 99) // 100] AS p99_lag_minutes,
       max(lag) AS max_lag_minutes
FROM lags
GROUP BY ingestion_date
