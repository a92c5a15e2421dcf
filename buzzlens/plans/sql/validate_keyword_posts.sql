-- A set-keyword request is accepted when its keyword is non-null.
SELECT post_id, keyword IS NOT NULL AS valid FROM keyword_posts
