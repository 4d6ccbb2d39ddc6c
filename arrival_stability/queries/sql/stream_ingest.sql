WITH audited AS (
    SELECT source_stop_id, count(*) AS files, count(*) FILTER (status = 'failed') AS failed_files,
           sum(rows_extracted)::BIGINT AS audited_rows
    FROM ${ingest_audit}
    GROUP BY ALL
)
SELECT audited.*, count(run_id) AS raw_rows, count(stop_name) AS named_rows, count(DISTINCT trip_id) AS trips,
       min(ingestion_timestamp) AS first_fetched_at, max(ingestion_timestamp) AS last_fetched_at
FROM audited LEFT JOIN ${ingest_snapshots} USING (source_stop_id)
GROUP BY ALL
