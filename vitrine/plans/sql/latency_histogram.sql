WITH d AS (SELECT DISTINCT response_id, run_id, latency_ms FROM api_responses WHERE latency_ms IS NOT NULL)
SELECT run_id, CASE WHEN latency_ms < 0 THEN 0 WHEN latency_ms >= 2000 THEN 21
                    ELSE floor(latency_ms / 100)::INTEGER + 1 END::INTEGER AS bucket, count(*) AS responses
FROM d GROUP BY 1, 2
