WITH visits AS (
    FROM ${complete_snapshots}
    WHERE route_short_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, route_short_name, ingestion_timestamp, stop_id
        ORDER BY estimateddeparture DESC, scheduleddeparture DESC
    ) = 1
),
neighbours AS (
    SELECT route_short_name, trip_id, lag(stop_id) OVER trip AS from_stop_id, stop_id AS to_stop_id,
           (estimate_second - schedule_second - lag(estimate_second - schedule_second) OVER trip) / 60 AS gain,
           scheduleddeparture > lag(scheduleddeparture) OVER trip
               AND estimateddeparture < lag(estimateddeparture) OVER trip AS is_conflict
    FROM visits
    WINDOW trip AS (PARTITION BY trip_id, route_short_name, ingestion_timestamp ORDER BY scheduleddeparture, stop_id)
)
SELECT route_short_name, from_stop_id, to_stop_id, count(*) AS pairs, count(DISTINCT trip_id) AS trips,
       count(*) FILTER (is_conflict) AS conflicts, avg(gain) AS avg_gain_minutes,
       list(gain ORDER BY gain)[(9 * count(*) + 9) // 10] AS p90_gain_minutes
FROM neighbours
WHERE from_stop_id IS NOT NULL
GROUP BY ALL
