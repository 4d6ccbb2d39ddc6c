SELECT min(run_id) AS run_id, * EXCLUDE (run_id), count(*) AS copies, count(DISTINCT run_id) AS runs
FROM raw_departure_snapshots
GROUP BY ALL
