SELECT * EXCLUDE (file_path, departure_no) FROM ${landed_departures}
