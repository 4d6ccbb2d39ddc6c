SELECT * FROM raw_departure_snapshots UNION ALL BY NAME SELECT * FROM legacy_departure_snapshots
