SELECT * EXCLUDE (match_length), TIMESTAMPTZ '2025-03-21 06:00:00+00' AS score_computed_at
FROM ${route_name_matches}
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY match_length DESC, route_short_name) = 1
