WITH attempts AS (
    SELECT *,
           CASE WHEN http_status IS NULL THEN 'No answer.'
                WHEN http_status <> 200 THEN 'HTTP status ' || http_status || '.'
                WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT'
                    THEN 'The body is not one JSON object.' END AS fault
    FROM departure_responses
)
SELECT stop_id, fetched_at, count(*) AS attempts, if(count(fault) < count(*), 'success', 'failed') AS status,
       if(status = 'failed', arg_max(fault, response_id), NULL) AS error_message
FROM attempts
GROUP BY stop_id, fetched_at
