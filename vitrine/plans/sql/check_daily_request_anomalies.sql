WITH d AS (SELECT DISTINCT response_id, requested_at FROM api_responses),
c AS (SELECT requested_at::DATE AS date_day, ln(count(*)) AS v FROM d GROUP BY 1),
m AS (SELECT date_day, v - lag(v) OVER (ORDER BY date_day) AS metric FROM c),
s AS (SELECT date_day, metric,
             avg(metric) OVER (ORDER BY date_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean,
             stddev_samp(metric) OVER (ORDER BY date_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sd FROM m)
SELECT date_day, metric, (metric - mean) / sd AS z FROM s
WHERE sd > 0 AND date_day BETWEEN DATE '2026-06-17' AND DATE '2026-06-30' AND abs((metric - mean) / sd) > 3
