SELECT DISTINCT ingestion_timestamp, source_stop_id, stop_id, trip_id, route_id, route_short_name,
       scheduleddeparture, estimateddeparture
FROM raw_departure_snapshots
