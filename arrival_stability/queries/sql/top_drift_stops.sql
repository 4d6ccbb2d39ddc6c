SELECT sort_rank::INT AS sort_rank, stop_id, stop_name,
       coalesce(nullif(stop_name, ''), nullif(stop_id, ''), 'Unknown stop') AS stop_label,
       observed_trips, p90_drift_minutes
FROM ${stop_drift_profile}
WHERE sort_rank <= 15
