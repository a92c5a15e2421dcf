-- Valid stored tallies of the keyword 'zentrix' (exact text).
SELECT post_id, keyword, pos AS pos_cnt, neg AS neg_cnt, datetime
FROM (
  SELECT post_id, keyword, datetime,
    CASE WHEN regexp_full_match(pos_cnt, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(regexp_extract(pos_cnt, '[+-]?[0-9]+') AS BIGINT) END AS pos,
    CASE WHEN regexp_full_match(neg_cnt, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(regexp_extract(neg_cnt, '[+-]?[0-9]+') AS BIGINT) END AS neg
  FROM tally_posts WHERE keyword = 'zentrix'
) t
WHERE pos IS NOT NULL AND neg IS NOT NULL AND datetime IS NOT NULL
