SELECT stop_id, trip_id, scheduled_date, ingestion_timestamp AS as_of, estimateddeparture AS estimated_departure,
       scheduleddeparture AS scheduled_departure, route_short_name,
       min(estimateddeparture) OVER departure AS earliest_estimate,
       max(estimateddeparture) OVER departure AS latest_estimate
FROM ${complete_snapshots}
WINDOW departure AS (PARTITION BY stop_id, trip_id, scheduled_date)
QUALIFY row_number() OVER (
    departure
    ORDER BY ingestion_timestamp DESC, estimateddeparture DESC, scheduleddeparture DESC,
             route_short_name DESC NULLS LAST
) = 1
