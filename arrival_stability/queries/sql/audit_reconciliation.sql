WITH audited AS (
    SELECT run_id, source_stop_id, count(*) AS files, sum(rows_extracted) FILTER (status = 'success') AS promised
    FROM departure_ingestion_audit
    GROUP BY ALL
),
kept AS (SELECT run_id, source_stop_id, count(*) AS found FROM raw_departure_snapshots GROUP BY ALL)
SELECT run_id, source_stop_id, coalesce(files, 0) AS audit_rows, coalesce(promised, 0)::BIGINT AS audited_rows,
       coalesce(found, 0) AS raw_rows,
       CASE WHEN audit_rows = 0 THEN 'no_audit' WHEN audited_rows = raw_rows THEN 'ok'
            WHEN raw_rows < audited_rows THEN 'raw_short' ELSE 'raw_extra' END AS verdict
FROM audited FULL JOIN kept USING (run_id, source_stop_id)
