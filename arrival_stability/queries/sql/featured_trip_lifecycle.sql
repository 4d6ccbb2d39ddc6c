SELECT * EXCLUDE (drift_minutes, update_count)
FROM ${featured_trip} JOIN ${trip_lifecycles} USING (stop_id, trip_id)
