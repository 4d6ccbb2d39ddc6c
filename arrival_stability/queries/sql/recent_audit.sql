SELECT row_number() OVER (
           ORDER BY ingestion_timestamp DESC, source_stop_id, status, rows_extracted, error_message
       )::INT AS sort_rank,
       source_stop_id, status, rows_extracted, error_message, ingestion_timestamp
FROM departure_ingestion_audit
QUALIFY sort_rank <= 25
