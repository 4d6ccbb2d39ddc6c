WITH latest AS (
    SELECT if(coalesce((document -> '$.result')::VARCHAR, 'null') IN ('null', '""', '[]', '{}'),
              document -> '$.Result', document -> '$.result') AS result
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM route_group_responses)
    WHERE http_status = 200 AND json_type(document) = 'OBJECT'
    ORDER BY fetched_at DESC, response_id DESC
    LIMIT 1
),
route_groups AS (SELECT unnest(json_extract(result, '$[*]')) AS route_group FROM latest),
names AS (SELECT route_group, unnest(json_extract(route_group, '$.routes[*].gtfsRoutes[*]')) AS name FROM route_groups)
SELECT name ->> '$' AS route_short_name,
       coalesce(route_group ->> '$.routeGroupName', '') AS route_group_name,
       coalesce(nullif(route_group ->> '$.color', ''), '808285') AS hex_color,
       coalesce(nullif(route_group ->> '$.textColor', ''), 'ffffff') AS text_hex_color
FROM names
WHERE json_type(name) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
