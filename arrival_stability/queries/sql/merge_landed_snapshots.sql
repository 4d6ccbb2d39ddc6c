WITH observations AS (
    SELECT ingestion_date, count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS new_rows
    FROM (SELECT *, true AS is_stored FROM raw_departure_snapshots UNION ALL SELECT *, false FROM ${ingest_snapshots})
    GROUP BY ingestion_date, ingestion_timestamp, source_stop_id, stop_id, trip_id, route_id, route_short_name,
             scheduleddeparture, estimateddeparture
)
SELECT ingestion_date, sum(stored_rows)::BIGINT AS rows_before, sum(new_rows)::BIGINT AS rows_offered,
       count(*) FILTER (stored_rows = 0) AS rows_inserted, rows_before + rows_inserted AS rows_after
FROM observations
GROUP BY ingestion_date
