SELECT response_id, latency_ms FROM api_responses WHERE latency_ms < 0 OR latency_ms > 2000
