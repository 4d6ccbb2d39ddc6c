-- The raw rows that can belong to a series, with their clocks in whole seconds.
SELECT *,
       floor(epoch(ingestion_timestamp))::BIGINT AS fetch_second,
       floor(epoch(estimateddeparture))::BIGINT AS estimate_second,
       floor(epoch(scheduleddeparture))::BIGINT AS schedule_second,
       timezone('UTC', scheduleddeparture)::DATE AS scheduled_date
FROM raw_departure_snapshots
WHERE stop_id IS NOT NULL AND trip_id IS NOT NULL
  AND scheduleddeparture IS NOT NULL AND estimateddeparture IS NOT NULL
