WITH failures(table_name, column_name, test_name, failing_value, row_count) AS (
    SELECT table_name, column_name, test_name, NULL::VARCHAR, failures
    FROM ${data_tests} WHERE test_name = 'not_null' AND failures > 0
    UNION ALL
    SELECT 'stg_departure_snapshots', 'snapshot_key', 'unique', snapshot_key, count(*)
    FROM ${stg_departure_snapshots} GROUP BY snapshot_key HAVING count(snapshot_key) > 1
    UNION ALL
    SELECT 'departure_drift_metrics', 'metric_key', 'unique', metric_key, count(*)
    FROM ${departure_drift_metrics} GROUP BY metric_key HAVING count(metric_key) > 1
    UNION ALL
    SELECT 'departure_ingestion_audit', 'status', 'accepted_values', status, count(*)
    FROM departure_ingestion_audit WHERE status NOT IN ('success', 'failed') GROUP BY status
    UNION ALL
    SELECT mart, 'eta_trust_label', 'accepted_values', eta_trust_label, count(*)
    FROM (
        SELECT 'eta_trust_route_scores' AS mart, eta_trust_label FROM ${eta_trust_route_scores}
        UNION ALL
        SELECT 'eta_trust_stop_scores', eta_trust_label FROM ${eta_trust_stop_scores}
    )
    WHERE eta_trust_label NOT IN ('High trust', 'Medium trust', 'Low trust')
    GROUP BY mart, eta_trust_label
)
FROM failures
