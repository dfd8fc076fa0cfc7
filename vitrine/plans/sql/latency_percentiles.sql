WITH d AS (SELECT DISTINCT response_id, run_id, latency_ms FROM api_responses WHERE latency_ms IS NOT NULL)
SELECT run_id, count(*) AS n, quantile_cont(latency_ms, 0.5)::DOUBLE AS p50,
       quantile_cont(latency_ms, 0.9)::DOUBLE AS p90, quantile_cont(latency_ms, 0.99)::DOUBLE AS p99
FROM d GROUP BY run_id
