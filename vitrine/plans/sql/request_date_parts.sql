WITH d AS (SELECT DISTINCT response_id, requested_at::DATE AS dd FROM api_responses)
SELECT response_id, dd AS request_date, dayofmonth(dd)::INTEGER AS day_of_month, dayofyear(dd)::INTEGER AS day_of_year,
       isodow(dd)::INTEGER AS day_of_week, (dayofweek(dd) + 1)::INTEGER AS day_of_week_sun,
       strftime(dd, '%a') AS day_name, strftime(dd, '%A') AS day_name_long,
       strftime(dd, '%b') AS month_name, strftime(dd, '%B') AS month_name_long
FROM d
