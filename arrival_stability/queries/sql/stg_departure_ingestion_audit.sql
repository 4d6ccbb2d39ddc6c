SELECT sha256(concat(run_id, '||', timezone('UTC', ingestion_timestamp), '||', source_stop_id, '||',
                     status, '||', rows_extracted, '||', error_message)) AS audit_key,
       *
FROM departure_ingestion_audit
