-- Accepted requests with the interval until the next accepted request.
SELECT post_id, keyword, posted_at AT TIME ZONE 'UTC' AS valid_from,
       lead(posted_at) OVER (ORDER BY posted_at, post_id) AT TIME ZONE 'UTC' AS valid_to
FROM keyword_posts WHERE keyword IS NOT NULL
