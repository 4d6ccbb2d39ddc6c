SELECT row_number() OVER (
           ORDER BY p90_drift_minutes DESC, observed_trip_count DESC, route_short_name, stop_id, route_id
       ) AS sort_rank,
       *
FROM (
    SELECT route_id, route_short_name, stop_id, coalesce(stop_display_name, stop_name, stop_id) AS stop_label,
           observed_trip_count,
           round(avg_drift_minutes::DECIMAL(24, 9), 2)::DOUBLE AS avg_drift_minutes,
           round(p90_drift_minutes, 2) AS p90_drift_minutes,
           eta_trust_score, eta_trust_label, suggested_buffer_minutes
    FROM ${eta_trust_route_stop_heatmap}
)
