SELECT row_number() OVER (
           ORDER BY source_stop_id, ingestion_timestamp, ingestion_date, request_url NULLS FIRST, status,
                    http_status_code NULLS FIRST, rows_extracted, duration_seconds NULLS FIRST,
                    error_message NULLS FIRST
       ) AS sort_rank,
       *
FROM departure_ingestion_audit
WHERE run_id = ${latest_run_id}
