WITH winners AS (
    SELECT 'raw-departures/' || strftime(timezone('UTC', fetched_at), '%Y-%m-%d/%H-%M-%S_') || stop_id || '.json'
               AS file_path,
           response_id, stop_id, fetched_at AS fetch_timestamp
    FROM departure_responses
    WHERE http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY file_path)
)
SELECT winners.*, places[1].name AS stop_name, coalesce(len(places) - 1, 0)::INT AS boarding_points
FROM winners
ASOF LEFT JOIN ${stop_descriptions} AS descriptions
  ON descriptions.stop_id = winners.stop_id AND described_at <= fetch_timestamp
