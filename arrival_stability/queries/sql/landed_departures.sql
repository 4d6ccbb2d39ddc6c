-- The raw rows of one ingestion run, after each one's file and place in it.
WITH readings AS ${envelope_values},
departures AS (
    SELECT file_path, departure_no,
           map(list(field), list({'text': text, 'moment': moment, 'number': number, 'flag': flag})) AS sent
    FROM readings
    WHERE departure_no > 0 AND file_path NOT IN (SELECT file_path FROM readings WHERE is_invalid)
    GROUP BY ALL
),
fetches AS (
    SELECT file_path, coalesce(moment, TIMESTAMPTZ '2025-03-21 06:00:00+00') AS fetched
    FROM readings
    WHERE departure_no = 0 AND field = 'fetch_timestamp'
),
named AS (
    SELECT file_path, departure_no, sent, fetched, source_stop_id,
           coalesce(sent['group_name'].text, sent_stop_name, override_name) AS group_name
    FROM departures
    JOIN fetches USING (file_path)
    JOIN ${opened_envelopes} USING (file_path)
    LEFT JOIN ${name_overrides} USING (source_stop_id)
)
SELECT file_path, departure_no, 'run-1' AS run_id, fetched AS ingestion_timestamp,
       timezone('UTC', fetched)::DATE AS ingestion_date, source_stop_id,
       sent['stop_id'].text AS stop_id,
       coalesce(sent['stop_name'].text, group_name) AS stop_name,
       coalesce(sent['point_name'].text, group_name || ' (' || sent['point_sub_name'].text || ')',
                group_name, stop_name) AS stop_display_name,
       sent['group_id'].text AS stop_group_id,
       group_name AS stop_group_name,
       coalesce(sent['point_id'].text, if(contains(stop_id, ':'), stop_id, NULL)) AS boarding_point_id,
       sent['point_name'].text AS boarding_point_name,
       sent['point_sub_name'].text AS boarding_point_sub_name,
       sent['stop_code'].text AS stop_code,
       sent['city'].text AS stop_city,
       sent['latitude'].number AS stop_latitude,
       sent['longitude'].number AS stop_longitude,
       sent['is_station'].flag AS is_station,
       sent['trip_id'].text AS trip_id,
       sent['route_id'].text AS route_id,
       sent['route_short_name'].text AS route_short_name,
       sent['scheduleddeparture'].moment AS scheduleddeparture,
       sent['estimateddeparture'].moment AS estimateddeparture,
       sent['recordedtime'].moment AS recordedtime,
       sent['minutestilldeparture'].number AS minutestilldeparture,
       sent['isrealtime'].flag AS isrealtime,
       sent['response_time'].moment AS response_time,
       sent['departure'].text AS raw_departure_json
FROM named
