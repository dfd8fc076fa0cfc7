WITH d AS (SELECT DISTINCT response_id, requested_at, http_status FROM api_responses),
w AS (SELECT time_bucket(INTERVAL 10 MINUTE, requested_at) AS window_start,
             http_status IS NULL OR http_status = 429 OR http_status >= 500 AS is_error FROM d)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS requests,
       count(*) FILTER (WHERE is_error) AS errors,
       (count(*) FILTER (WHERE is_error))::DOUBLE / count(*) AS error_rate
FROM w GROUP BY window_start
