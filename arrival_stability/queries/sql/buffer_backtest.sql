WITH series AS ${named_series},
buffers AS (
    SELECT days.route_short_name, days.service_date, count(drift_minutes) AS history_trips,
           ceil(quantile_disc(drift_minutes, 0.9))::INT AS suggested_buffer_minutes
    FROM (SELECT DISTINCT route_short_name, service_date FROM series) AS days
    LEFT JOIN series ON series.route_short_name = days.route_short_name
                    AND series.service_date BETWEEN days.service_date - 7 AND days.service_date - 1
    GROUP BY ALL
)
SELECT route_short_name, service_date, history_trips, suggested_buffer_minutes, count(*) AS observed_trips,
       sum((drift_minutes <= suggested_buffer_minutes)::INT)::BIGINT AS covered_trips,
       avg((drift_minutes <= suggested_buffer_minutes)::INT) AS covered_share
FROM buffers JOIN series USING (route_short_name, service_date)
GROUP BY ALL
