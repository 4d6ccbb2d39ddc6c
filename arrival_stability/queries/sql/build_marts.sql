SELECT 'stg_departure_snapshots' AS model, 'view' AS kind, count(*) AS row_count FROM ${stg_departure_snapshots}
UNION ALL SELECT 'stg_departure_ingestion_audit', 'view', count(*) FROM departure_ingestion_audit
UNION ALL SELECT 'stg_route_colors', 'view', count(*) FROM route_colors
UNION ALL SELECT 'int_departure_eta_updates', 'view', count(*) FROM ${int_departure_eta_updates}
UNION ALL SELECT 'departure_drift_metrics', 'table', count(*) FROM ${departure_drift_metrics}
UNION ALL SELECT 'daily_stop_drift_summary', 'table', count(*) FROM ${daily_stop_drift_summary}
UNION ALL SELECT 'daily_route_drift_summary', 'table', count(*) FROM ${daily_route_drift_summary}
UNION ALL SELECT 'eta_trust_route_scores', 'table', count(*) FROM ${eta_trust_route_scores}
UNION ALL SELECT 'eta_trust_stop_scores', 'table', count(*) FROM ${eta_trust_stop_scores}
UNION ALL SELECT 'eta_trust_route_stop_heatmap', 'table', count(*) FROM ${eta_trust_route_stop_heatmap}
