WITH objects AS (
    SELECT ingestion_date, document, count(*) OVER (PARTITION BY ingestion_date) AS day_rows
    FROM (SELECT ingestion_date, try_cast(raw_departure_json AS JSON) AS document FROM raw_departure_snapshots)
    WHERE json_type(document) = 'OBJECT'
),
fields AS (
    SELECT ingestion_date, day_rows, unnest(json_keys(document)) AS field_name,
           unnest(json_extract(document, '$.*')) AS value
    FROM objects
)
SELECT ingestion_date, field_name,
       CASE coalesce(json_type(value), 'NULL')
            WHEN 'VARCHAR' THEN if(value::VARCHAR = '""', 'empty', 'string')
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_kind,
       count(*) AS row_count, count(*) / max(day_rows) AS row_share
FROM fields
GROUP BY ALL
