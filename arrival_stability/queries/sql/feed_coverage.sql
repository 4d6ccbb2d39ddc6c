SELECT row_number() OVER (ORDER BY row_count DESC, source_stop_id, stop_id, stop_name, route_short_name)::INT
           AS sort_rank,
       *
FROM (
    SELECT source_stop_id, stop_id, stop_name, route_short_name, count(*) AS row_count,
           min(ingestion_timestamp) AS first_seen_at, max(ingestion_timestamp) AS last_seen_at
    FROM raw_departure_snapshots
    GROUP BY ALL
)
QUALIFY sort_rank <= 25
