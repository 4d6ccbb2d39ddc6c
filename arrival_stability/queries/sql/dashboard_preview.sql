SELECT count(*) AS scored_routes,
       round(avg(eta_trust_score)::DECIMAL(24, 9), 1)::DOUBLE AS avg_route_trust_score,
       round(avg(suggested_buffer_minutes)::DECIMAL(24, 9), 1)::DOUBLE AS avg_suggested_buffer_minutes,
       round(avg(p90_drift_minutes)::DECIMAL(24, 9), 2)::DOUBLE AS avg_p90_drift_minutes
FROM ${eta_trust_route_scores}
