-- Each posted snapshot with the first null field.
SELECT post_id, reason IS NULL AS valid, reason
FROM (
  SELECT post_id,
    CASE WHEN keyword IS NULL THEN 'keyword'
         WHEN related_keywords IS NULL THEN 'related_keywords'
         WHEN datetime IS NULL THEN 'datetime' END AS reason
  FROM cloud_posts
) t
