WITH runs AS (
    SELECT run_id, min(ingestion_timestamp) AS run_time, count(*) AS files,
           count(DISTINCT source_stop_id) AS polled_stops,
           count(*) FILTER (status <> 'success') AS failed_files,
           count(*) FILTER (status = 'success' AND rows_extracted = 0) AS empty_files,
           failed_files / files AS failure_share
    FROM departure_ingestion_audit
    GROUP BY run_id
)
SELECT runs.*, count(ingestion_timestamp) AS raw_rows,
       count(*) FILTER (ingestion_timestamp < run_time - INTERVAL 60 MINUTE) AS late_rows,
       max(epoch_us(run_time) - epoch_us(ingestion_timestamp)) / 6e7 AS max_lag_minutes
FROM runs LEFT JOIN raw_departure_snapshots USING (run_id)
GROUP BY ALL
