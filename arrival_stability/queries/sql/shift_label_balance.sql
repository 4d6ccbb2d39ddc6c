SELECT count(*) AS training_rows, count(*) FILTER (will_shift_3plus_minutes = 1) AS positive_rows,
       avg(will_shift_3plus_minutes) AS positive_share,
       CASE WHEN training_rows < 50 THEN 'too_few_rows'
            WHEN positive_rows IN (0, training_rows) THEN 'one_class' ELSE 'ok' END AS verdict
FROM ${shift_examples}
