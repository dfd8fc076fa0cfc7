WITH d AS (SELECT DISTINCT response_id, run_id, latency_ms FROM api_responses WHERE latency_ms IS NOT NULL),
s AS (SELECT run_id, min(latency_ms) AS mn, max(latency_ms) AS mx, sum(latency_ms) AS sm FROM d GROUP BY run_id)
SELECT run_id, 'min' AS statistic, mn::BIGINT AS value FROM s WHERE mn < 5
UNION ALL SELECT run_id, 'max', mx::BIGINT FROM s WHERE mx > 5000
UNION ALL SELECT run_id, 'sum', sm::BIGINT FROM s WHERE sm > 100000000
