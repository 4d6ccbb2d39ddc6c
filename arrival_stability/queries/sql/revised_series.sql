-- The metrics over history and landed files together, beside what the history alone gave.
WITH together AS ${raw_after_ingestion},
revised AS (WITH raw_departure_snapshots AS (FROM together) FROM ${departure_drift_metrics})
SELECT revised.*, earlier.first_ingestion_date AS earlier_date,
       CASE WHEN earlier.update_count IS NULL THEN 'inserted'
            WHEN earlier.update_count < revised.update_count THEN 'updated' ELSE 'unchanged' END AS change
FROM revised
LEFT JOIN ${departure_drift_metrics} AS earlier
       ON earlier.stop_id = revised.stop_id AND earlier.trip_id = revised.trip_id
      AND earlier.route_id IS NOT DISTINCT FROM revised.route_id
      AND earlier.route_short_name IS NOT DISTINCT FROM revised.route_short_name
