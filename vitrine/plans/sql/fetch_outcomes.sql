WITH d AS (SELECT DISTINCT response_id, run_id, object_id, http_status, body FROM api_responses),
c AS (
  SELECT *, CASE
    WHEN http_status IS NULL THEN 'transport_error'
    WHEN http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' THEN 'ok'
    WHEN http_status = 200 THEN 'invalid_body'
    WHEN http_status = 404 THEN 'not_found'
    ELSE 'http_error' END AS outcome
  FROM d)
SELECT run_id, outcome, count(DISTINCT response_id) AS responses, count(DISTINCT object_id) AS objects
FROM c GROUP BY run_id, outcome
