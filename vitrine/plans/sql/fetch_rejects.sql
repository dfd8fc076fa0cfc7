WITH d AS (SELECT DISTINCT response_id, object_id, http_status, body, error FROM api_responses)
SELECT response_id, object_id, CASE
    WHEN http_status IS NULL THEN 'transport_error'
    WHEN http_status = 200 THEN 'invalid_body'
    WHEN http_status = 404 THEN 'not_found'
    ELSE 'http_error' END AS outcome, error
FROM d WHERE NOT (http_status = 200 AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false))
   OR http_status IS NULL
