-- Answers of either service that landed more than an hour after they were requested.
SELECT source, response_id, run_id, requested_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(requested_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT 'feed' AS source, response_id, run_id, requested_at, landed_at FROM feed_responses
      UNION ALL
      SELECT DISTINCT 'browse', response_id, run_id, requested_at, landed_at FROM browse_responses)
WHERE epoch_us(landed_at) - epoch_us(requested_at) > 3600000000
