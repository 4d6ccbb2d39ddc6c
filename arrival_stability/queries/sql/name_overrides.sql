SELECT id AS source_stop_id, arg_max(name, entry_no) AS override_name
FROM (
    SELECT entry_no, regexp_replace(stop_id, '^\s+|\s+$', '', 'g') AS id,
           regexp_replace(stop_name, '^\s+|\s+$', '', 'g') AS name
    FROM stop_name_overrides
)
WHERE id <> '' AND name <> ''
GROUP BY id
