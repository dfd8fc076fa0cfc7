WITH d AS (SELECT DISTINCT response_id, requested_at::DATE AS dd FROM api_responses)
SELECT response_id, (DATE '2026-06-30' - dd)::INTEGER AS days_ago, dd = DATE '2026-06-29' AS is_yesterday,
       DATE '2026-06-22' AS last_week_start, dd >= DATE '2026-06-22' AND dd < DATE '2026-06-29' AS is_last_week,
       DATE '2026-05-01' AS last_month_start, date_trunc('month', dd) = DATE '2026-05-01' AS is_last_month,
       'May' AS last_month_name
FROM d
