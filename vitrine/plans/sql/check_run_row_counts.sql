SELECT run_id, n FROM (SELECT run_id, count(DISTINCT response_id) AS n FROM api_responses GROUP BY run_id)
WHERE n < 1 OR n > 5000
