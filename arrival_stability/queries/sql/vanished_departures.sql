WITH departures AS (
    SELECT source_stop_id, stop_id, trip_id, scheduled_date, count(DISTINCT ingestion_timestamp) AS sightings,
           max(ingestion_timestamp) AS last_seen_at,
           last(estimateddeparture ORDER BY ingestion_timestamp, estimateddeparture) AS last_estimate,
           last((estimate_second - fetch_second) / 60 ORDER BY ingestion_timestamp, estimateddeparture) AS minutes_left
    FROM ${complete_snapshots}
    GROUP BY ALL
),
polls AS (SELECT DISTINCT source_stop_id, ingestion_timestamp AS next_poll_at FROM raw_departure_snapshots)
SELECT departures.*, next_poll_at
FROM departures ASOF JOIN polls ON polls.source_stop_id = departures.source_stop_id AND next_poll_at > last_seen_at
WHERE minutes_left > 10 AND next_poll_at <= last_seen_at + INTERVAL 5 MINUTE
