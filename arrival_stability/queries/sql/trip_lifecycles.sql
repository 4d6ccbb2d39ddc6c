WITH polls AS (
    SELECT stop_id, trip_id, ingestion_timestamp, estimateddeparture, scheduleddeparture, minutestilldeparture,
           (epoch_us(estimateddeparture) - epoch_us(scheduleddeparture)) / 6e7 AS offset_from_schedule_minutes,
           (epoch_us(estimateddeparture) - epoch_us(ingestion_timestamp)) / 6e7 AS time_before_eta_minutes
    FROM raw_departure_snapshots
    WHERE stop_id IS NOT NULL AND trip_id IS NOT NULL AND estimateddeparture IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stop_id, trip_id, ingestion_timestamp
        ORDER BY estimateddeparture, scheduleddeparture, minutestilldeparture
    ) = 1
)
SELECT *,
       first_value(estimateddeparture) OVER newest_first AS final_observed_eta,
       first_value(offset_from_schedule_minutes) OVER newest_first AS final_observed_offset
FROM polls
WINDOW newest_first AS (PARTITION BY stop_id, trip_id ORDER BY ingestion_timestamp DESC)
