SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY posted_at, post_id) AS n
  FROM cloud_posts WHERE keyword IS NOT NULL
) f WHERE n <= 50
