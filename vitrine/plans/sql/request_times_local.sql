WITH d AS (SELECT DISTINCT response_id, requested_at FROM api_responses)
SELECT response_id,
       timezone('America/Los_Angeles', timezone('UTC', requested_at))::TIMESTAMP AS requested_at_local,
       timezone('America/Los_Angeles', timezone('UTC', requested_at))::DATE AS local_date
FROM d
