-- Keywords of valid tallies ranked by total count, then keyword.
SELECT keyword, tweet_count,
       CAST(row_number() OVER (ORDER BY tweet_count DESC, keyword ASC) AS INTEGER) AS rank
FROM (SELECT keyword, CAST(sum(pos_cnt) + sum(neg_cnt) AS BIGINT) AS tweet_count
      FROM /*VALID_TALLIES*/ v GROUP BY keyword) t
