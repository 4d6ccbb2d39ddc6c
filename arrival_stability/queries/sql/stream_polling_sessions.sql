WITH polls AS (
    SELECT source_stop_id, ingestion_timestamp, count(*) AS poll_rows,
           (epoch_us(ingestion_timestamp) - epoch_us(lag(ingestion_timestamp) OVER stop)) / 6e7 AS gap
    FROM raw_departure_snapshots
    GROUP BY source_stop_id, ingestion_timestamp
    WINDOW stop AS (PARTITION BY source_stop_id ORDER BY ingestion_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 5) OVER (PARTITION BY source_stop_id ORDER BY ingestion_timestamp) AS session_no
    FROM polls
)
SELECT source_stop_id, min(ingestion_timestamp) AS session_start, max(ingestion_timestamp) AS session_end,
       count(*) AS polls, sum(poll_rows)::BIGINT AS snapshot_rows, max(gap) FILTER (gap > 5) AS gap_before_minutes
FROM numbered
GROUP BY source_stop_id, session_no
