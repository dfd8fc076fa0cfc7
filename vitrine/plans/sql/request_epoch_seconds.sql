WITH d AS (SELECT DISTINCT response_id, requested_at FROM api_responses)
SELECT response_id, epoch_us(requested_at) / 1000000.0 AS epoch_seconds,
       floor(epoch_us(requested_at) / 1000000.0)::BIGINT AS epoch_whole,
       make_timestamp(floor(epoch_us(requested_at) / 1000000.0)::BIGINT * 1000000) AS back_to_timestamp
FROM d
