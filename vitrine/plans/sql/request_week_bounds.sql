WITH d AS (SELECT DISTINCT response_id, requested_at::DATE AS dd FROM api_responses)
SELECT response_id, (dd - dayofweek(dd)::INTEGER) AS week_start, (dd - dayofweek(dd)::INTEGER + 6) AS week_end,
       ((dayofyear(dd) - 1) // 7 + 1)::INTEGER AS week_of_year,
       (dd - (isodow(dd) - 1)::INTEGER) AS iso_week_start, (dd - (isodow(dd) - 1)::INTEGER + 6) AS iso_week_end,
       weekofyear(dd)::INTEGER AS iso_week_of_year
FROM d
