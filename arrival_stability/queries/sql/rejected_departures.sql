SELECT file_path, departure_no, field AS field_name, if(is_string, text, NULL) AS bad_text
FROM ${envelope_values}
WHERE is_invalid
  AND field IN ('departure', 'scheduleddeparture', 'estimateddeparture', 'recordedtime', 'minutestilldeparture')
