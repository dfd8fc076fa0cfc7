WITH d AS (SELECT DISTINCT response_id, run_id, latency_ms FROM api_responses),
t AS (SELECT run_id, coalesce(sum(latency_ms), 0) AS total_latency FROM d GROUP BY run_id),
s AS (SELECT avg(total_latency) AS m, stddev_samp(total_latency) AS sd FROM t)
SELECT run_id, total_latency::BIGINT AS total_latency, (total_latency - m) / sd AS z FROM t, s
WHERE sd > 0 AND abs((total_latency - m) / sd) > 3
