SELECT run_id FROM departure_ingestion_audit ORDER BY ingestion_timestamp DESC, run_id DESC LIMIT 1
