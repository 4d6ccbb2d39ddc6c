WITH configured AS ${configured_stop_ids},
stops AS (
    SELECT id FROM configured
    UNION SELECT source_stop_id FROM raw_departure_snapshots
    UNION SELECT source_stop_id FROM departure_ingestion_audit
),
seen AS (
    SELECT id AS source_stop_id, id IN (SELECT id FROM configured) AS is_configured,
           (SELECT max(ingestion_timestamp) FROM raw_departure_snapshots AS raw WHERE raw.source_stop_id = id)
               AS last_fetched_at,
           (SELECT max(ingestion_timestamp) FROM departure_ingestion_audit AS audit
            WHERE audit.source_stop_id = id AND status = 'success') AS last_success_at
    FROM stops
)
SELECT *, (floor(epoch(max(last_fetched_at) OVER ())) - floor(epoch(last_fetched_at))) / 60 AS age_minutes,
       CASE WHEN last_fetched_at IS NULL THEN 'never_seen' WHEN age_minutes > 30 THEN 'stale' ELSE 'fresh' END AS state
FROM seen
