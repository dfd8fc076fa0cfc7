WITH d AS (SELECT DISTINCT response_id, run_id, object_id, requested_at, received_at, http_status, body
           FROM api_responses),
s AS (SELECT run_id, count(*) AS responses,
             count(*) FILTER (WHERE http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT') AS ok,
             count(*) FILTER (WHERE received_at > requested_at + INTERVAL 1 HOUR) AS late,
             count(DISTINCT object_id) AS objects
      FROM d GROUP BY run_id)
SELECT r.run_id, r.status, epoch_us(r.finished_at - r.started_at) / 1000000.0 AS duration_s,
       coalesce(s.responses, 0) AS responses, coalesce(s.ok, 0) AS ok, coalesce(s.late, 0) AS late,
       coalesce(s.objects, 0) AS objects
FROM fetch_runs r LEFT JOIN s ON s.run_id = r.run_id
