WITH candidates AS (
    SELECT response_id, json_extract(document, ['$.result', '$.results', '$.routes', '$.stops', '$.data']) AS found
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM stop_list_responses WHERE http_status = 200)
),
lists AS (
    SELECT response_id,
           coalesce(json_extract([value FOR value IN found IF json_type(value) = 'ARRAY'][1], '$[*]'),
                    json_extract([value FOR value IN found IF json_type(value) = 'OBJECT'][1], '$.*')) AS items
    FROM candidates
)
SELECT response_id, item_no,
       [id ->> '$' FOR id IN json_extract(item, ['$.stop_id', '$.id'])
        IF if(json_type(id) = 'VARCHAR', (id ->> '$') <> '', try_cast(id ->> '$' AS DOUBLE) <> 0)][1] AS stop_id,
       if(json_type(item, '$.name') IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, nullif(item ->> '$.name', '')) AS stop_name
FROM (SELECT response_id, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM lists)
