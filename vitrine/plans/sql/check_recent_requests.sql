SELECT last_requested FROM (
  SELECT coalesce(max(requested_at), TIMESTAMP '1970-01-01 00:00:00') AS last_requested FROM api_responses
  WHERE requested_at <= TIMESTAMP '2026-07-01 00:00:00')
WHERE last_requested < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 DAY
