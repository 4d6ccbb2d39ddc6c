WITH features AS (
    SELECT unnest(['time_to_departure_minutes', 'current_offset_minutes', 'minutes_till_departure', 'snapshot_number',
                   'is_real_time_flag', 'hour_of_day', 'day_of_week', 'route_short_name', 'stop_id']) AS feature
),
examples AS (
    SELECT true AS is_baseline, * FROM ${shift_training_set}
    UNION ALL
    SELECT false, * FROM (
        WITH raw_departure_snapshots AS (
            WITH stop_name_overrides(entry_no, stop_id, stop_name) AS (SELECT 0, '', '')
            FROM ${ingest_snapshots}
        )
        FROM ${shift_training_set}
    )
),
readings AS (
    SELECT is_baseline, feature, to_json(examples) ->> feature AS text,
           if(feature LIKE '%minutes%' OR feature = 'snapshot_number', try_cast(text AS DOUBLE), NULL) AS value
    FROM examples, features
),
deciles AS (
    SELECT feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS ordered FROM readings WHERE is_baseline GROUP BY feature)
),
binned AS (
    SELECT feature, count(*) FILTER (is_baseline) AS baseline, count(*) FILTER (NOT is_baseline) AS current
    FROM readings LEFT JOIN deciles USING (feature)
    GROUP BY feature, if(value IS NULL, text, len([edge FOR edge IN edges IF edge < value])::VARCHAR)
),
shares AS (
    SELECT *, (baseline + 0.5) / sum(baseline + 0.5) OVER whole AS b,
           (current + 0.5) / sum(current + 0.5) OVER whole AS c
    FROM binned
    WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, coalesce(sum(baseline), 0)::BIGINT AS baseline_rows, coalesce(sum(current), 0)::BIGINT AS current_rows,
       if(least(baseline_rows, current_rows) > 0, count(*), NULL) AS bins,
       if(bins > 0, sum((c - b) * ln(c / b)), NULL) AS stability_index,
       if(bins > 0, sum(if(baseline = 0, current, 0))::BIGINT, NULL) AS unseen_rows
FROM features LEFT JOIN shares USING (feature)
GROUP BY feature
