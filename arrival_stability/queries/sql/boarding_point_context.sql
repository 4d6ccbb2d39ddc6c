SELECT file_path, departure_no, stop_id, stop_name, stop_display_name, stop_group_id, stop_group_name,
       boarding_point_id, boarding_point_name, boarding_point_sub_name, stop_code, stop_city,
       stop_latitude, stop_longitude, is_station
FROM ${landed_departures}
