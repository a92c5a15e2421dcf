-- Each posted tally with the first field that fails the store's rules.
SELECT post_id, reason IS NULL AS valid, reason
FROM (
  SELECT post_id,
    CASE
      WHEN keyword IS NULL THEN 'keyword'
      WHEN (CASE WHEN regexp_full_match(pos_cnt, '\s*[+-]?[0-9]+\s*')
                 THEN TRY_CAST(regexp_extract(pos_cnt, '[+-]?[0-9]+') AS BIGINT) END) IS NULL THEN 'pos_cnt'
      WHEN (CASE WHEN regexp_full_match(neg_cnt, '\s*[+-]?[0-9]+\s*')
                 THEN TRY_CAST(regexp_extract(neg_cnt, '[+-]?[0-9]+') AS BIGINT) END) IS NULL THEN 'neg_cnt'
      WHEN datetime IS NULL THEN 'datetime'
    END AS reason
  FROM tally_posts
) t
