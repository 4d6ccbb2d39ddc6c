SELECT row_number() OVER (ORDER BY suggested_buffer_minutes DESC, observed_trip_count DESC, stop_id) AS sort_rank,
       stop_id, coalesce(stop_display_name, stop_name, stop_id) AS stop_label, observed_trip_count,
       eta_trust_score, eta_trust_label, student_guidance, suggested_buffer_minutes,
       round(p90_drift_minutes, 2) AS p90_drift_minutes
FROM ${eta_trust_stop_scores}
