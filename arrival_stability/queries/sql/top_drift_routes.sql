SELECT sort_rank::INT AS sort_rank, route_short_name, observed_trips, p90_drift_minutes
FROM ${route_drift_profile}
WHERE sort_rank <= 15
