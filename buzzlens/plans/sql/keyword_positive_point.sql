-- Per watchlist keyword: count, positive ratio (1.0 when N = 0) and percent text.
SELECT keyword, CAST(P + N AS BIGINT) AS tweet_count,
       CASE WHEN N = 0 THEN 1.0 ELSE P::DOUBLE / (P + N)::DOUBLE END AS positive_ratio,
       CASE WHEN N = 0 THEN '100%'
            ELSE CAST((P::DOUBLE / (P + N)::DOUBLE) * 100.0 AS VARCHAR) || '%' END AS point
FROM (
  SELECT w.keyword, coalesce(sum(v.pos_cnt), 0) AS P, coalesce(sum(v.neg_cnt), 0) AS N
  FROM (SELECT DISTINCT keyword FROM watchlist WHERE keyword IS NOT NULL) w
  LEFT JOIN /*VALID_TALLIES*/ v ON v.keyword = w.keyword
  GROUP BY w.keyword
) t
