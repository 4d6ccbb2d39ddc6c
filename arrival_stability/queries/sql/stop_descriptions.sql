-- The describing answer of each stop and fetch time. The first of its `places` is the group, the rest its points.
WITH results AS (
    SELECT stop_id, fetched_at, response_id,
           if(coalesce((document -> '$.result')::VARCHAR, 'null') IN ('null', '""', '[]', '{}'),
              document -> '$.Result', document -> '$.result') AS result
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM stop_detail_responses WHERE http_status = 200)
),
described AS (
    SELECT stop_id, fetched_at,
           [{'texts': [if(json_type(place, path) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), place ->> path, NULL)
                       FOR path IN ['$.id', '$.name', '$.subName', '$.stopCode', '$.url', '$.city']],
             'flags': [if(json_type(place, path) = 'BOOLEAN', (place ->> path) = 'true', NULL)
                       FOR path IN ['$.isStation', '$.isAccessible']],
             'numbers': [if(json_type(place, path) <> 'VARCHAR', try_cast(place ->> path AS DOUBLE), NULL)
                         FOR path IN ['$.location.latitude', '$.location.longitude']]}
            FOR place IN [result] || json_extract(result, '$.boardingPoints[*]')
            IF json_type(place) = 'OBJECT'] AS found
    FROM results
    WHERE json_type(result) = 'OBJECT' AND len(json_keys(result)) > 0
    QUALIFY row_number() OVER (PARTITION BY stop_id, fetched_at ORDER BY response_id DESC) = 1
)
SELECT stop_id, fetched_at AS described_at,
       [{'id': place.texts[1], 'name': place.texts[2], 'sub_name': place.texts[3], 'code': place.texts[4],
         'url': place.texts[5], 'city': place.texts[6], 'is_station': place.flags[1], 'is_accessible': place.flags[2],
         'latitude': place.numbers[1], 'longitude': place.numbers[2]} FOR place IN found] AS places
FROM described
