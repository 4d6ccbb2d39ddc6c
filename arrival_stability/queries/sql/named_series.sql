-- The series that have a route name, with their drift in whole seconds.
SELECT *, round(drift_minutes * 60)::BIGINT AS drift_seconds, first_ingestion_date AS service_date
FROM ${departure_drift_metrics}
WHERE route_short_name IS NOT NULL
