WITH summary AS (
    SELECT route_short_name,
           isodow(timezone('UTC', scheduled_departure)) >= 6 AS is_weekend,
           hour(timezone('UTC', scheduled_departure))::INT AS hour_of_day,
           count(*) AS observed_trip_count, avg(drift_minutes) AS avg_drift_minutes,
           quantile_disc(drift_minutes, 0.9) AS p90_drift_minutes
    FROM ${dated_drift_metrics}
    WHERE route_short_name IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       greatest(10, round(100 - 9 * p90_drift_minutes::DECIMAL(24, 6)))::INT AS eta_trust_score,
       ceil(p90_drift_minutes)::INT AS suggested_buffer_minutes,
       CASE WHEN p90_drift_minutes <= 2 THEN 'High trust'
            WHEN p90_drift_minutes <= 5 THEN 'Medium trust' ELSE 'Low trust' END AS eta_trust_label
FROM summary
