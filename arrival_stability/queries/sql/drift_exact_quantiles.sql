SELECT count(*) AS observed_trips,
       quantile_cont(drift_minutes, 0.5) AS median_drift,
       quantile_cont(drift_minutes, 0.9) AS p90_drift
FROM ${departure_drift_metrics}
