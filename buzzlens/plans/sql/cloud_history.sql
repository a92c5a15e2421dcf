-- Stored snapshots of the keyword 'zentrix' (exact text), as stored.
SELECT post_id, keyword, related_keywords, datetime
FROM cloud_posts
WHERE keyword = 'zentrix' AND related_keywords IS NOT NULL AND datetime IS NOT NULL
