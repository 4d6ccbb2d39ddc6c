SELECT * FROM raw_departure_snapshots UNION ALL SELECT * FROM ${ingest_snapshots}
