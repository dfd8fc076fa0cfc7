WITH ok AS (
  SELECT response_id, object_id, requested_at, body FROM api_responses
  WHERE http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY requested_at DESC, response_id DESC) AS rn FROM ok
), b AS (
  SELECT json_extract_string(body, '$.department') AS department, count(*) AS count_b FROM latest WHERE rn = 1
  GROUP BY 1
), a AS (SELECT department, count(*) AS count_a FROM objects GROUP BY 1)
SELECT coalesce(a.department, b.department) AS department, coalesce(count_a, 0) AS count_a,
       coalesce(count_b, 0) AS count_b, abs(coalesce(count_a, 0) - coalesce(count_b, 0)) AS diff
FROM a FULL JOIN b ON a.department IS NOT DISTINCT FROM b.department
