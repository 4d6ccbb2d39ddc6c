WITH centred AS (
    SELECT *, quantile_disc(drift_seconds, 0.5) OVER route AS middle
    FROM ${named_series}
    WINDOW route AS (PARTITION BY route_short_name)
    QUALIFY count(*) OVER route >= 10
),
scaled AS (
    SELECT *,
           greatest(30, quantile_disc(abs(drift_seconds - middle), 0.5) OVER (PARTITION BY route_short_name)) AS spread
    FROM centred
)
SELECT stop_id, trip_id, route_id, route_short_name, drift_minutes, middle / 60 AS route_median_minutes,
       spread / 60 AS route_spread_minutes, (drift_seconds - middle) / spread AS anomaly_score
FROM scaled
WHERE drift_seconds - middle > 6 * spread
