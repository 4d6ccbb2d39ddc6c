WITH raw_departure_snapshots AS (
    WITH stop_name_overrides(entry_no, stop_id, stop_name) AS (SELECT 0, '', '')
    FROM ${ingest_snapshots}
)
SELECT route_id, route_short_name, route_group_name, hex_color, observed_trip_count, avg_drift_minutes,
       avg_update_count, p90_drift_minutes, eta_trust_score, suggested_buffer_minutes, eta_trust_label
FROM ${eta_trust_route_scores}
