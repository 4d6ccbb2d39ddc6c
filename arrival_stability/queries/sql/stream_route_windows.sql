SELECT to_timestamp(floor(epoch(ingestion_timestamp) / 1800) * 1800) AS window_start, route_short_name,
       count(*) AS snapshot_rows,
       count(*) FILTER (isrealtime) AS real_time_rows,
       count(*) FILTER (estimateddeparture IS NULL) AS missing_estimates,
       avg(floor(epoch(estimateddeparture)) - floor(epoch(scheduleddeparture))) / 60 AS avg_offset_minutes,
       max(floor(epoch(estimateddeparture)) - floor(epoch(scheduleddeparture))) / 60 AS max_offset_minutes
FROM raw_departure_snapshots
GROUP BY ALL
