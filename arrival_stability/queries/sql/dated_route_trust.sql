WITH summary AS (
    SELECT route_id, route_short_name, count(*) AS observed_trip_count,
           quantile_disc(drift_minutes, 0.9) AS p90_drift_minutes
    FROM ${dated_drift_metrics}
    WHERE route_short_name IS NOT NULL
    GROUP BY ALL
),
dated AS (
    SELECT *,
       greatest(10, round(100 - 9 * p90_drift_minutes::DECIMAL(24, 6)))::INT AS eta_trust_score,
       ceil(p90_drift_minutes)::INT AS suggested_buffer_minutes,
       CASE WHEN p90_drift_minutes <= 2 THEN 'High trust'
            WHEN p90_drift_minutes <= 5 THEN 'Medium trust' ELSE 'Low trust' END AS eta_trust_label
    FROM summary
)
SELECT dated.*, undated.observed_trip_count AS undated_trip_count, undated.eta_trust_score AS undated_trust_score,
       dated.eta_trust_score - undated.eta_trust_score AS score_change
FROM dated
LEFT JOIN ${stream_route_trust} AS undated
       ON dated.route_id IS NOT DISTINCT FROM undated.route_id AND dated.route_short_name = undated.route_short_name
