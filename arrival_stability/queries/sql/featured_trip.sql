SELECT stop_id, trip_id,
       coalesce(nullif(route_short_name, ''), 'Unknown route') AS route_label,
       coalesce(nullif(stop_name, ''), stop_id) AS stop_label,
       drift_minutes, update_count
FROM ${departure_drift_metrics}
ORDER BY update_count >= 5 DESC, drift_minutes DESC, update_count DESC, stop_id, trip_id, route_id, route_short_name
LIMIT 1
