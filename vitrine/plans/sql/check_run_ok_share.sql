WITH d AS (SELECT DISTINCT response_id, run_id, http_status FROM api_responses)
SELECT run_id, ok_share FROM (
  SELECT run_id, count(*) FILTER (WHERE http_status = 200)::DOUBLE / count(*) AS ok_share FROM d GROUP BY run_id)
WHERE ok_share < 0.9 OR ok_share > 1.0
