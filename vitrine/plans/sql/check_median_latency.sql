WITH d AS (SELECT DISTINCT response_id, run_id, latency_ms FROM api_responses WHERE latency_ms IS NOT NULL)
SELECT run_id, median_latency FROM (
  SELECT run_id, quantile_cont(latency_ms, 0.5)::DOUBLE AS median_latency FROM d GROUP BY run_id)
WHERE median_latency < 100 OR median_latency > 400
