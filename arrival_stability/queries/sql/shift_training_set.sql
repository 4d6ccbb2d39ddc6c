SELECT * EXCLUDE (actual_shift_minutes) FROM ${shift_examples}
