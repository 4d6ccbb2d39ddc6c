WITH loads AS (
    SELECT 'raw_departure_snapshots' AS table_name, ingestion_timestamp AS loaded_at FROM raw_departure_snapshots
    UNION ALL
    SELECT 'departure_ingestion_audit', ingestion_timestamp FROM departure_ingestion_audit
    UNION ALL
    VALUES ('raw_departure_snapshots', NULL), ('departure_ingestion_audit', NULL)
),
checks AS (
    SELECT unnest(['2025-03-10 08:00:00+00', '2025-03-17 17:00:00+00', '2025-03-21 06:00:00+00']::TIMESTAMPTZ[])
           AS checked_at
)
SELECT table_name, checked_at,
       max(loaded_at) FILTER (loaded_at <= checked_at) AS last_loaded_at,
       count(*) FILTER (loaded_at > checked_at) AS later_rows,
       (floor(epoch(checked_at)) - floor(epoch(last_loaded_at))) / 60 AS age_minutes,
       CASE WHEN age_minutes <= 60 THEN 'pass' WHEN age_minutes <= 1440 THEN 'warn' ELSE 'error' END AS status
FROM loads, checks
GROUP BY table_name, checked_at
