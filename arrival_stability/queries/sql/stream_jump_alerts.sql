WITH polls AS (
    SELECT stop_id, trip_id, route_id, route_short_name, ingestion_timestamp AS fetched_at,
           max(estimate_second) AS estimate
    FROM ${complete_snapshots}
    GROUP BY ALL
)
SELECT * EXCLUDE (estimate), lag(fetched_at) OVER series AS previous_fetched_at,
       (estimate - lag(estimate) OVER series) / 60 AS jump_minutes
FROM polls
WINDOW series AS (PARTITION BY stop_id, trip_id, route_id, route_short_name ORDER BY fetched_at)
QUALIFY abs(jump_minutes) >= 3 AND fetched_at <= previous_fetched_at + INTERVAL 60 MINUTE
