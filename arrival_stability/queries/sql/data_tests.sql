WITH staged AS ${stg_departure_snapshots},
metrics AS ${departure_drift_metrics},
routes AS ${eta_trust_route_scores},
stops AS ${eta_trust_stop_scores},
null_rows(table_name, column_name, failures) AS (
    SELECT 'raw_departure_snapshots', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (
            SELECT run_id, ingestion_timestamp, ingestion_date, source_stop_id
            FROM raw_departure_snapshots)) ON COLUMNS(*))
    UNION ALL
    SELECT 'departure_ingestion_audit', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (
            SELECT run_id, ingestion_timestamp, ingestion_date, source_stop_id
            FROM departure_ingestion_audit)) ON COLUMNS(*))
    UNION ALL
    SELECT 'route_colors', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (
            SELECT route_short_name
            FROM route_colors)) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_departure_snapshots', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (
            SELECT snapshot_key, run_id, ingestion_timestamp, ingestion_date, source_stop_id
            FROM staged)) ON COLUMNS(*))
    UNION ALL
    SELECT 'int_departure_eta_updates', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (
            SELECT snapshot_key, run_id, stop_id, trip_id, estimated_departure, scheduled_departure
            FROM ${int_departure_eta_updates})) ON COLUMNS(*))
    UNION ALL
    SELECT 'departure_drift_metrics', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (
            SELECT metric_key, first_ingestion_date, last_ingestion_date, stop_id, trip_id, drift_minutes, update_count
            FROM metrics)) ON COLUMNS(*))
    UNION ALL
    SELECT 'daily_stop_drift_summary', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (
            SELECT service_date, stop_id
            FROM ${daily_stop_drift_summary})) ON COLUMNS(*))
    UNION ALL
    SELECT 'daily_route_drift_summary', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (
            SELECT service_date
            FROM ${daily_route_drift_summary})) ON COLUMNS(*))
    UNION ALL
    SELECT 'eta_trust_route_scores', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (
            SELECT route_short_name, observed_trip_count, eta_trust_score, suggested_buffer_minutes
            FROM routes)) ON COLUMNS(*))
    UNION ALL
    SELECT 'eta_trust_stop_scores', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (
            SELECT stop_id, observed_trip_count, eta_trust_score, suggested_buffer_minutes
            FROM stops)) ON COLUMNS(*))
    UNION ALL
    SELECT 'eta_trust_route_stop_heatmap', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM (
            SELECT route_short_name, stop_id, observed_trip_count, eta_trust_score
            FROM ${eta_trust_route_stop_heatmap})) ON COLUMNS(*))
),
results AS (
    SELECT table_name, column_name, 'not_null' AS test_name, failures FROM null_rows
    UNION ALL
    SELECT 'stg_departure_snapshots', 'snapshot_key', 'unique', count(snapshot_key)
    FROM (SELECT snapshot_key FROM staged GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'departure_drift_metrics', 'metric_key', 'unique', count(metric_key)
    FROM (SELECT metric_key FROM metrics GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'departure_ingestion_audit', 'status', 'accepted_values', count(DISTINCT status)
    FROM departure_ingestion_audit WHERE status NOT IN ('success', 'failed')
    UNION ALL
    SELECT 'eta_trust_route_scores', 'eta_trust_label', 'accepted_values', count(DISTINCT eta_trust_label)
    FROM routes WHERE eta_trust_label NOT IN ('High trust', 'Medium trust', 'Low trust')
    UNION ALL
    SELECT 'eta_trust_stop_scores', 'eta_trust_label', 'accepted_values', count(DISTINCT eta_trust_label)
    FROM stops WHERE eta_trust_label NOT IN ('High trust', 'Medium trust', 'Low trust')
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
