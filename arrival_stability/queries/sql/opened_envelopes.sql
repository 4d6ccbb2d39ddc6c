-- One row per readable file. `departures` is null where the list is invalid.
WITH documents AS (
    SELECT file_path, try_cast(content AS JSON) AS document
    FROM snapshot_files
    WHERE ends_with(file_path, '.json') AND len(string_split(file_path, '/')) <= 2
),
located AS (
    SELECT file_path, document, coalesce(json_type(document) = 'OBJECT', false) AS is_envelope,
           [path FOR path IN ['departures', 'result.departures', 'result', 'Result', 'data.departures']
            IF json_type(document, '$.api_response.' || path) <> 'NULL'][1] AS list_path,
           json_extract(document, '$.api_response.' || list_path) AS listed,
           [if(json_type(document, path) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'),
               nullif(document ->> path, ''), NULL)
            FOR path IN ['$.stop_id', '$.stop_name']] AS header
    FROM documents
)
SELECT file_path, document, is_envelope, coalesce(header[1], 'unknown') AS source_stop_id,
       header[2] AS sent_stop_name, list_path,
       CASE WHEN listed IS NULL OR listed::VARCHAR IN ('""', '{}') THEN []
            WHEN json_type(listed) = 'ARRAY' THEN json_extract(listed, '$[*]') END AS departures
FROM located
