SELECT DISTINCT regexp_replace(stop_id, '^\s+|\s+$', '', 'g') AS id FROM configured_stops WHERE id <> ''
