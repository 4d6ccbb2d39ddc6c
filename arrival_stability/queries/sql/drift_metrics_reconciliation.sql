-- Every value of both tables as one row, under its column's name without underscores.
WITH sides AS (
    SELECT true AS is_mart, stop_id, trip_id, route_id, route_short_name, update_count, to_json(mart) AS all_values
    FROM ${departure_drift_metrics} AS mart
    UNION ALL
    SELECT false, stop_id, trip_id, route_id, route_short_name, update_count, to_json(compact)
    FROM ${drift_metrics_compact} AS compact
),
cells AS (
    SELECT *, all_values ->> name AS text, json_type(all_values, name) = 'DOUBLE' AS is_double
    FROM (SELECT *, unnest(json_keys(all_values)) AS name FROM sides)
    WHERE name <> 'metric_computed_at'
),
compared AS (
    SELECT stop_id, trip_id, route_id, route_short_name, any_value(name) FILTER (is_mart) AS name,
           max(update_count) FILTER (is_mart) AS mart_count,
           max(update_count) FILTER (NOT is_mart) AS compact_count,
           count(*) = 2 AND (count(text) = 1 OR if(bool_and(is_double),
               max(try_cast(text AS DOUBLE)) - min(try_cast(text AS DOUBLE)) > 1e-6, min(text) < max(text))) AS differs
    FROM cells
    GROUP BY stop_id, trip_id, route_id, route_short_name, replace(cells.name, '_', '')
)
SELECT stop_id, trip_id, route_id, route_short_name,
       CASE WHEN max(compact_count) IS NULL THEN 'mart_only' WHEN max(mart_count) IS NULL THEN 'compact_only'
            WHEN bool_or(differs) THEN 'different' ELSE 'equal' END AS verdict,
       if(verdict LIKE '%only', NULL, coalesce(string_agg(name, ',' ORDER BY name) FILTER (differs), ''))
           AS differing_columns,
       max(mart_count) AS mart_update_count, max(compact_count) AS compact_update_count
FROM compared
GROUP BY stop_id, trip_id, route_id, route_short_name
