-- The latest accepted request (ties to the larger post_id), else 'OMG'.
SELECT coalesce(max(keyword), 'OMG') AS keyword, max(post_id) AS post_id,
       max(posted_at) AT TIME ZONE 'UTC' AS posted_at
FROM (SELECT keyword, post_id, posted_at FROM keyword_posts WHERE keyword IS NOT NULL
      ORDER BY posted_at DESC, post_id DESC LIMIT 1) t
