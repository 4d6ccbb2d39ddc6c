WITH envelopes AS ${opened_envelopes},
details AS (
    SELECT file_path, source_stop_id, coalesce(sent_stop_name, override_name) AS stop_name, moment AS fetch_timestamp,
           coalesce(len(json_keys(document, '$.stop_metadata')), 0) > 0 AS has_metadata,
           list_path, len(departures)::INT AS departures
    FROM envelopes
    JOIN ${envelope_values} USING (file_path)
    LEFT JOIN ${name_overrides} USING (source_stop_id)
    WHERE is_envelope AND departure_no = 0 AND field = 'fetch_timestamp'
)
SELECT file_path, is_envelope, details.* EXCLUDE (file_path) FROM envelopes LEFT JOIN details USING (file_path)
