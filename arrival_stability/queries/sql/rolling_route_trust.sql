WITH series AS ${named_series},
weeks AS (
    SELECT days.route_short_name, days.service_date, count(*) AS observed_trip_count,
           quantile_disc(drift_minutes, 0.9) AS p90_drift_minutes
    FROM (SELECT DISTINCT route_short_name, service_date FROM series) AS days
    JOIN series ON series.route_short_name = days.route_short_name
               AND series.service_date BETWEEN days.service_date - 6 AND days.service_date
    GROUP BY ALL
),
graded AS (
    SELECT *,
       greatest(10, round(100 - 9 * p90_drift_minutes::DECIMAL(24, 6)))::INT AS eta_trust_score,
       ceil(p90_drift_minutes)::INT AS suggested_buffer_minutes,
       CASE WHEN p90_drift_minutes <= 2 THEN 'High trust'
            WHEN p90_drift_minutes <= 5 THEN 'Medium trust' ELSE 'Low trust' END AS eta_trust_label
    FROM weeks
)
SELECT *, lag(eta_trust_label) OVER (PARTITION BY route_short_name ORDER BY service_date) AS previous_label
FROM graded
