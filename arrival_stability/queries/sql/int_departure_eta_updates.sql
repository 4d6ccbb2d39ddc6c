WITH linked AS (
    SELECT snapshot_key, run_id, ingestion_timestamp, stop_id, trip_id, route_id, route_short_name,
           scheduled_departure, estimated_departure,
           lag(estimated_departure) OVER series AS previous_estimated_departure,
           first_value(scheduled_departure) OVER series AS first_scheduled_departure,
           first_value(estimated_departure) OVER series AS first_estimated_departure,
           last_value(estimated_departure) OVER series AS last_estimated_departure
    FROM ${stg_departure_snapshots}
    WHERE stop_id IS NOT NULL AND trip_id IS NOT NULL
      AND scheduled_departure IS NOT NULL AND estimated_departure IS NOT NULL
    WINDOW series AS (
        PARTITION BY stop_id, trip_id, route_id, route_short_name
        ORDER BY ingestion_timestamp, estimated_departure, scheduled_departure, run_id, snapshot_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT *,
       (floor(epoch(estimated_departure)) - floor(epoch(previous_estimated_departure))) / 60 AS eta_delta_minutes,
       coalesce(estimated_departure < previous_estimated_departure, false)::INT AS monotonicity_violation,
       greatest(eta_delta_minutes, 0) AS forward_jump_minutes,
       greatest(-eta_delta_minutes, 0) AS backward_jump_minutes
FROM linked
