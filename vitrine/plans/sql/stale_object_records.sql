WITH ok AS (
  SELECT response_id, run_id, object_id, requested_at FROM api_responses
  WHERE http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY requested_at DESC, response_id DESC) AS rn FROM ok
)
SELECT object_id, requested_at AS last_ok_requested_at, run_id FROM ranked
WHERE rn = 1 AND requested_at < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY
