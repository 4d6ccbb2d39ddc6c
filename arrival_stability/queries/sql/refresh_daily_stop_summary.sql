WITH series AS ${revised_series},
affected AS (SELECT unnest([first_ingestion_date, earlier_date]) AS day FROM series WHERE change <> 'unchanged')
SELECT first_ingestion_date AS service_date, stop_id, count(*) AS observed_trip_count,
       avg(drift_minutes) AS avg_drift_minutes, quantile_disc(drift_minutes, 0.9) AS p90_drift_minutes,
       avg(update_count) AS avg_update_count, avg((drift_minutes >= 5)::INT) AS pct_trips_drift_ge_5_min,
       first_ingestion_date IN (SELECT day FROM affected WHERE day IS NOT NULL) AS day_replaced
FROM series
GROUP BY first_ingestion_date, stop_id
