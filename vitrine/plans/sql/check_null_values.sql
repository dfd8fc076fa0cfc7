SELECT 'latency_not_null' AS check_name, response_id FROM api_responses WHERE latency_ms IS NULL
UNION ALL
SELECT 'error_null_with_status', response_id FROM api_responses WHERE http_status IS NOT NULL AND error IS NOT NULL
