WITH requests AS (
    SELECT response_id, any_value(run_id) AS run_id, any_value(requested_at) AS requested_at, any_value(http_status) AS http_status
    FROM api_responses GROUP BY response_id
), minutes AS (
    SELECT run_id, date_trunc('minute', requested_at) AS minute, count(*) AS requests,
           count(*) FILTER (WHERE http_status = 429) AS throttled
    FROM requests GROUP BY ALL
)
SELECT m.run_id, m.minute, r.max_workers, m.requests, m.requests / 60.0::DOUBLE AS requests_per_second, m.throttled,
       m.throttled / m.requests::DOUBLE AS throttled_share
FROM minutes m LEFT JOIN fetch_runs r ON r.run_id = m.run_id
