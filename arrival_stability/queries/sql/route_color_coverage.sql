WITH names AS (
    SELECT route_short_name AS name, count(*) AS snapshot_rows
    FROM raw_departure_snapshots
    WHERE route_short_name IS NOT NULL
    GROUP BY ALL
),
palette AS (SELECT DISTINCT route_group_name, hex_color, text_hex_color FROM route_colors)
SELECT name AS route_short_name, snapshot_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM route_colors) AS listed WHERE listed.route_short_name = name)
           AS exact_matches,
       count(palette.route_group_name) OVER (PARTITION BY name) AS palette_matches,
       coalesce(palette.route_group_name, name) AS route_group_name,
       coalesce(palette.hex_color, '808285') AS hex_color,
       coalesce(palette.text_hex_color, 'ffffff') AS text_hex_color
FROM names LEFT JOIN palette ON contains(upper(name), upper(palette.route_group_name))
QUALIFY row_number() OVER (
    PARTITION BY name
    ORDER BY length(palette.route_group_name) DESC, palette.route_group_name, palette.hex_color, palette.text_hex_color
) = 1
