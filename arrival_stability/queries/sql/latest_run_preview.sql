SELECT row_number() OVER (
           ORDER BY source_stop_id, estimateddeparture NULLS FIRST, ingestion_timestamp,
                    stop_id NULLS FIRST, trip_id NULLS FIRST, route_short_name NULLS FIRST
       ) AS sort_rank,
       run_id, source_stop_id, estimateddeparture, ingestion_timestamp, stop_id, trip_id, route_short_name
FROM raw_departure_snapshots
WHERE run_id = ${latest_run_id}
