-- Answers and body characters per service, request day and HTTP status.
SELECT source, CAST(requested_at AS DATE) AS day, http_status,
       count(DISTINCT response_id) AS n_responses,
       sum(coalesce(length(body), 0)) AS body_chars
FROM (SELECT DISTINCT 'feed' AS source, response_id, requested_at, http_status, body FROM feed_responses
      UNION ALL
      SELECT DISTINCT 'browse', response_id, requested_at, http_status, body FROM browse_responses)
GROUP BY 1, 2, 3
