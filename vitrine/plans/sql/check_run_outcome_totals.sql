WITH d AS (SELECT DISTINCT response_id, run_id, http_status FROM api_responses),
o AS (SELECT run_id, count(*) FILTER (WHERE http_status = 200) AS ok,
             count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed FROM d GROUP BY run_id)
SELECT r.run_id, coalesce(o.ok, 0) AS ok, coalesce(o.failed, 0) AS failed, r.ids_requested
FROM fetch_runs r LEFT JOIN o ON o.run_id = r.run_id
WHERE r.ids_requested IS NOT NULL AND coalesce(o.ok, 0) + coalesce(o.failed, 0) <> r.ids_requested
