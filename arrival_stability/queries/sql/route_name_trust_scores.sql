SELECT * EXCLUDE (match_length) FROM ${route_name_matches}
