SELECT sha256(concat(run_id, '||', timezone('UTC', ingestion_timestamp), '||', source_stop_id, '||',
                     stop_id, '||', trip_id, '||', timezone('UTC', estimateddeparture))) AS snapshot_key,
       * RENAME (scheduleddeparture AS scheduled_departure, estimateddeparture AS estimated_departure,
                 recordedtime AS recorded_time, minutestilldeparture AS minutes_till_departure,
                 isrealtime AS is_real_time),
       (floor(epoch(estimateddeparture)) - floor(epoch(scheduleddeparture))) / 60 AS estimate_offset_minutes,
       (floor(epoch(estimateddeparture)) - floor(epoch(ingestion_timestamp))) / 60 AS time_to_departure_minutes
FROM (SELECT DISTINCT * FROM raw_departure_snapshots)
