SELECT response_id, requested_at, received_at FROM api_responses WHERE NOT (received_at > requested_at)
