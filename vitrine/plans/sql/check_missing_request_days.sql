WITH b AS (SELECT min(requested_at)::DATE AS s, max(requested_at)::DATE AS e FROM api_responses),
days AS (SELECT unnest(generate_series(b.s, b.e - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date_day FROM b)
SELECT date_day FROM days WHERE date_day NOT IN (SELECT DISTINCT requested_at::DATE FROM api_responses)
