SELECT stop_id, trip_id, route_id, route_short_name, metric_key, first_ingestion_date, last_ingestion_timestamp,
       update_count, drift_minutes, net_drift_minutes, monotonicity_violation_count,
       absolute_eta_movement_minutes, prediction_volatility_minutes, change
FROM ${revised_series}
