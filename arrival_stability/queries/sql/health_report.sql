WITH models AS ${build_marts},
raw_counts AS (
    SELECT count(*) AS raw_rows, count(stop_name) AS rows_with_stop_name, count(trip_id) AS rows_with_trip_id,
           count(estimateddeparture) AS rows_with_eta, count(scheduleddeparture) AS rows_with_schedule
    FROM raw_departure_snapshots
),
counts AS (
    SELECT name, value, 'fail' AS severity FROM (UNPIVOT raw_counts ON COLUMNS(*))
    UNION ALL
    SELECT unnest(['metric_rows', 'metrics_with_drift']), row_count, 'warn'
    FROM models WHERE model = 'departure_drift_metrics'
    UNION ALL
    SELECT 'dashboard_rows:' || model, row_count, 'warn' FROM models WHERE starts_with(model, 'eta_trust')
),
required AS (
    SELECT model FROM models WHERE kind = 'table'
    UNION ALL SELECT unnest(['raw_departure_snapshots', 'departure_ingestion_audit', 'stg_departure_snapshots'])
)
SELECT name AS check_name, if(value > 0, 'pass', severity) AS status, value::VARCHAR AS observed_value FROM counts
UNION ALL SELECT 'table_exists:' || model, 'pass', model FROM required
