SELECT response_id, http_status FROM api_responses WHERE http_status IN (500, 502, 503)
