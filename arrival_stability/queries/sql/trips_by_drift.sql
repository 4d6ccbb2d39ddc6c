SELECT row_number() OVER (
           ORDER BY drift_minutes DESC, update_count DESC, stop_id, trip_id, route_id, route_short_name
       ) AS sort_rank,
       stop_id, trip_id, route_id, route_short_name, drift_minutes, update_count
FROM ${departure_drift_metrics}
