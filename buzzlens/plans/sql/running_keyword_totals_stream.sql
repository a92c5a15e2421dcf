-- Per exact keyword of valid tallies: total count and positive ratio.
SELECT keyword, CAST(P + N AS BIGINT) AS tweet_count,
       CASE WHEN N = 0 THEN 1.0 ELSE P::DOUBLE / (P + N)::DOUBLE END AS positive_ratio
FROM (SELECT keyword, sum(pos_cnt) AS P, sum(neg_cnt) AS N FROM /*VALID_TALLIES*/ v GROUP BY keyword) t
