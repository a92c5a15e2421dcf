SELECT * FROM (
  SELECT post_id, posted_at, keyword, datetime,
    CASE WHEN regexp_full_match(pos_cnt, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(regexp_extract(pos_cnt, '[+-]?[0-9]+') AS BIGINT) END AS pos_cnt,
    CASE WHEN regexp_full_match(neg_cnt, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(regexp_extract(neg_cnt, '[+-]?[0-9]+') AS BIGINT) END AS neg_cnt
  FROM tally_posts
) v
WHERE keyword IS NOT NULL AND datetime IS NOT NULL AND pos_cnt IS NOT NULL AND neg_cnt IS NOT NULL
