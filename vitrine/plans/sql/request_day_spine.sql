WITH b AS (SELECT min(requested_at)::DATE AS s, max(requested_at)::DATE AS e FROM api_responses)
SELECT unnest(generate_series(b.s, b.e, INTERVAL 1 DAY))::DATE AS date_day FROM b
