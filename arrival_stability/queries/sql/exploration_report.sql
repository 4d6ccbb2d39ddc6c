SELECT count(*) AS observed_trip_metrics,
       count(DISTINCT route_short_name) AS observed_routes,
       count(DISTINCT stop_id) AS observed_stops,
       quantile_disc(drift_minutes, 0.5) AS median_drift,
       quantile_disc(drift_minutes, 0.9) AS p90_drift,
       (SELECT count(*) FROM raw_departure_snapshots) AS raw_snapshot_rows,
       (SELECT count(DISTINCT run_id) FROM raw_departure_snapshots) AS ingestion_runs
FROM ${departure_drift_metrics}
