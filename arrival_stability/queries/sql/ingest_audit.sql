SELECT 'run-1' AS run_id, TIMESTAMPTZ '2025-03-21 06:00:00+00' AS ingestion_timestamp,
       DATE '2025-03-21' AS ingestion_date, source_stop_id, 'raw-departures/' || source_stop_id AS request_url,
       if(is_accepted, 'success', 'failed') AS status, NULL::INT AS http_status_code,
       if(is_accepted, len(departures), 0) AS rows_extracted, NULL::DOUBLE AS duration_seconds
FROM (
    SELECT *, is_envelope AND departures IS NOT NULL
              AND file_path NOT IN (SELECT file_path FROM ${envelope_values} WHERE is_invalid) AS is_accepted
    FROM ${opened_envelopes}
)
