SELECT stop_id, trip_id, route_id, route_short_name, first_ingestion_timestamp, last_ingestion_timestamp,
       update_count, drift_minutes, net_drift_minutes, monotonicity_violation_count, max_forward_jump_minutes,
       max_backward_jump_minutes, absolute_eta_movement_minutes, prediction_volatility_minutes
FROM ${departure_drift_metrics}
