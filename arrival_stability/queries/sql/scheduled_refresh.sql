WITH all_raw AS ${raw_after_ingestion},
all_audit AS (FROM departure_ingestion_audit UNION ALL BY NAME FROM ${ingest_audit}),
new_colors AS ${load_route_colors}
FROM (
    WITH raw_departure_snapshots AS (FROM all_raw),
    departure_ingestion_audit AS (FROM all_audit),
    route_colors AS (FROM new_colors),
    failed AS (
        SELECT (SELECT count(*) FROM ${data_tests} WHERE status = 'fail') AS tests,
               (SELECT count(*) FROM ${health_report} WHERE status = 'fail') AS checks
    )
    SELECT 'ingest' AS task, 'raw_departure_snapshots' AS item, count(*) AS observed, 'success' AS status
    FROM raw_departure_snapshots
    UNION ALL SELECT 'ingest', 'departure_ingestion_audit', count(*), 'success' FROM departure_ingestion_audit
    UNION ALL SELECT 'ingest', 'route_colors', count(*), 'success' FROM route_colors
    UNION ALL SELECT 'build', model, row_count, 'success' FROM ${build_marts}
    UNION ALL SELECT 'test', 'failed_tests', tests, if(tests = 0, 'success', 'failed') FROM failed
    UNION ALL SELECT 'verify', 'failed_checks', if(tests = 0, checks, NULL),
                     CASE WHEN tests > 0 THEN 'skipped' WHEN checks > 0 THEN 'failed' ELSE 'success' END FROM failed
)
