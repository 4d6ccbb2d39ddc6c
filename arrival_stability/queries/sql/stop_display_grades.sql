WITH stops AS (
    SELECT *, greatest(10, 100 - 9 * p90_drift_minutes::DECIMAL(24, 6)) AS points FROM ${eta_trust_stop_scores}
)
SELECT stop_id,
       coalesce(nullif(stop_display_name, ''), nullif(stop_name, ''), nullif(stop_id, ''), 'Unknown stop')
           AS stop_label,
       p90_drift_minutes,
       if(points % 2 = 0.5, floor(points), round(points))::INT AS eta_trust_score,
       greatest(1, suggested_buffer_minutes) AS suggested_buffer_minutes,
       eta_trust_label AS risk_label,
       CASE WHEN p90_drift_minutes <= 2 THEN '#16a34a'
            WHEN p90_drift_minutes <= 5 THEN '#f59e0b' ELSE '#ef4444' END AS risk_color
FROM stops
