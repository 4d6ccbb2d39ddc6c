-- Drifts and edges are in thirtieths of a second, which makes every edge a whole number.
WITH drifts AS (SELECT round(drift_minutes * 60)::BIGINT * 30 AS drift FROM ${departure_drift_metrics}),
bounds AS (
    SELECT if(min(drift) = max(drift), 900, 0) AS margin, min(drift) - margin AS low,
           (max(drift) + margin - low) // 30 AS width
    FROM drifts
    HAVING count(*) > 0
),
bins AS (
    SELECT bin_no::INT AS bin_no, low + (bin_no - 1) * width AS lower_edge, low + bin_no * width AS upper_edge
    FROM bounds, generate_series(1, 30) AS numbers(bin_no)
)
SELECT bin_no, lower_edge / 1800 AS lower_minutes, upper_edge / 1800 AS upper_minutes, count(drift) AS observed_trips
FROM bins LEFT JOIN drifts ON drift >= lower_edge AND (drift < upper_edge OR bin_no = 30)
GROUP BY ALL
