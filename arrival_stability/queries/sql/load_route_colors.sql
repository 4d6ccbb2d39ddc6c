WITH good AS (
    SELECT json_extract(document, '$[*]') AS elements
    FROM (SELECT version_no, try_cast(content AS JSON) AS document FROM route_color_files)
    WHERE json_type(document) = 'ARRAY'
      AND len([1 FOR element IN elements IF (element ->> '$.route_short_name') IS NULL]) = 0
    ORDER BY version_no DESC
    LIMIT 1
)
SELECT * FROM route_colors WHERE NOT EXISTS (FROM good)
UNION ALL
SELECT element ->> '$.route_short_name', element ->> '$.route_group_name', element ->> '$.hex_color',
       element ->> '$.text_hex_color'
FROM (SELECT unnest(elements) AS element FROM good)
