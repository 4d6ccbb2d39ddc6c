SELECT row_number() OVER (ORDER BY eta_trust_score, observed_trip_count DESC, route_id) AS sort_rank,
       route_id, route_short_name, route_group_name, hex_color, text_hex_color, observed_trip_count,
       eta_trust_score, eta_trust_label, student_guidance, suggested_buffer_minutes,
       round(p50_drift_minutes, 2) AS p50_drift_minutes,
       round(p90_drift_minutes, 2) AS p90_drift_minutes,
       round((pct_trips_drift_ge_5_min * 100)::DECIMAL(24, 9), 1)::DOUBLE AS pct_trips_drift_ge_5_min
FROM ${eta_trust_route_scores}
