-- Every field of every departure as one row: its first present spelling, read as each type.
-- Departure 0 stands for the envelope itself.
WITH spellings(field, type, paths) AS (VALUES
    ('fetch_timestamp', 'time', ['file.fetch_timestamp']),
    ('response_time', 'time', ['response.time']),
    ('stop_id', 'name', ['own.stop_id', 'own.stopId', 'stop.stop_id', 'stop.id']),
    ('stop_name', 'name', ['own.stop_name', 'own.stopName', 'stop.stop_name', 'stop.name']),
    ('trip_id', 'name', ['own.trip_id', 'own.tripId', 'own.trip.trip_id', 'own.trip.tripId', 'own.trip.id']),
    ('route_id', 'name', ['own.route_id', 'own.routeId', 'own.route.route_id', 'own.route.routeId', 'own.route.id']),
    ('route_short_name', 'name', ['own.route_short_name', 'own.routeShortName', 'own.headsign',
                                  'own.route.route_short_name', 'own.route.routeShortName', 'own.route.short_name',
                                  'own.route.shortName', 'own.route.route_id', 'own.route.id']),
    ('scheduleddeparture', 'time', ['own.scheduledDeparture', 'own.scheduled_departure', 'own.scheduled']),
    ('estimateddeparture', 'time', ['own.estimatedDeparture', 'own.estimated_departure', 'own.expected']),
    ('recordedtime', 'time', ['own.recordedTime', 'own.recorded_time']),
    ('minutestilldeparture', 'number', ['own.minutesTillDeparture', 'own.minutes_till_departure', 'own.mins']),
    ('isrealtime', 'flag', ['own.isRealTime', 'own.is_real_time', 'own.is_monitored']),
    ('group_id', 'name', ['metadata.stop_group_id', 'metadata.id']),
    ('group_name', 'name', ['metadata.stop_group_name', 'metadata.name']),
    ('city', 'name', ['metadata.city']),
    ('is_station', 'flag', ['metadata.is_station', 'metadata.isStation']),
    ('point_id', 'name', ['point.id']),
    ('point_name', 'name', ['point.name']),
    ('point_sub_name', 'name', ['point.sub_name', 'point.subName']),
    ('stop_code', 'name', ['point.stop_code', 'point.stopCode', 'metadata.stop_code', 'metadata.stopCode']),
    ('latitude', 'number', ['place.latitude']),
    ('longitude', 'number', ['place.longitude'])
),
envelopes AS ${opened_envelopes},
listed AS (
    SELECT file_path, document -> '$.stop_metadata' AS metadata, document -> '$.api_response.time' AS response_time,
           document -> '$.api_response.stop' AS response_stop,
           generate_subscripts(departures, 1)::INT AS departure_no, unnest(departures) AS own
    FROM envelopes
),
located AS (
    SELECT *,
           if(json_type(own, '$.stop') = 'OBJECT' AND len(json_keys(own, '$.stop')) > 0, own -> '$.stop', response_stop)
               AS stop,
           [id ->> '$' FOR id IN [(own -> '$.stop_id'), (own -> '$.stopId'), (stop -> '$.stop_id'), (stop -> '$.id')]
            IF json_type(id) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND (id ->> '$') <> ''][1] AS stop_id,
           if(coalesce((metadata -> '$.boarding_points')::VARCHAR, 'null') IN ('null', '""', '[]', '{}'),
              json_extract(metadata, '$.boardingPoints[*]'), json_extract(metadata, '$.boarding_points[*]')) AS points
    FROM listed
),
matched AS (
    SELECT *,
           [point FOR point IN points
            IF json_type(point, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND (point ->> '$.id') = stop_id][-1] AS point
    FROM located
),
contexts AS (
    SELECT file_path, departure_no, own,
           json_object('own', own, 'stop', stop, 'metadata', metadata, 'point', point,
                       'place', coalesce(point, metadata), 'response', json_object('time', response_time)) AS context
    FROM matched
    UNION ALL
    SELECT file_path, 0, NULL, json_object('file', json_object('fetch_timestamp', document -> '$.fetch_timestamp'))
    FROM envelopes
),
picked AS (
    SELECT file_path, departure_no, field, type,
           [found FOR found IN [json_extract(context, '$.' || path) FOR path IN paths]
            IF (found ->> '$') <> '' AND (type <> 'name' OR json_type(found) NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT'))][1]
               AS value
    FROM contexts, spellings
),
typed AS (
    SELECT file_path, departure_no, field, type, json_type(value) = 'VARCHAR' AS is_string, value ->> '$' AS text,
           regexp_replace(text, '^\s+|\s+$', '', 'g') AS bare,
           CASE WHEN type <> 'time' THEN NULL
                WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN if(text::DOUBLE BETWEEN -62135596800 AND 253402300799, to_timestamp(text::DOUBLE), NULL)
                WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
                    THEN timezone('UTC', try_cast(bare AS TIMESTAMP))
                WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                    THEN try_cast(bare AS TIMESTAMPTZ) END AS moment,
           if(regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(bare AS DOUBLE), NULL)
               AS number,
           lower(bare) IN ('true', 't', '1', 'yes', 'y') AS flag
    FROM picked
)
SELECT file_path, departure_no, field, is_string, text, moment, number, flag,
       coalesce(CASE type WHEN 'time' THEN bare <> '' AND moment IS NULL
                          WHEN 'number' THEN text IS NOT NULL AND number IS NULL END, false) AS is_invalid
FROM typed
UNION ALL
SELECT file_path, departure_no, 'departure', json_type(own) = 'VARCHAR', own ->> '$', NULL, NULL, NULL,
       json_type(own) IS DISTINCT FROM 'OBJECT'
FROM contexts
WHERE departure_no > 0
