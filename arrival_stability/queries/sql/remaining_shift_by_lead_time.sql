SELECT least(60, greatest(-5, floor(time_to_departure_minutes / 5) * 5))::INT AS lead_from_minutes,
       is_real_time_flag, count(*) AS examples, avg(will_shift_3plus_minutes) AS shaky_share,
       quantile_disc(remaining_eta_shift_minutes, 0.5) AS p50_shift_minutes,
       quantile_disc(remaining_eta_shift_minutes, 0.9) AS p90_shift_minutes
FROM ${shift_examples}
GROUP BY ALL
