-- Valid tallies with a readable UTC datetime, summed per keyword and hour.
SELECT keyword, hour_ts, CAST(pos AS BIGINT) AS pos_cnt, CAST(neg AS BIGINT) AS neg_cnt,
       CAST(pos + neg AS BIGINT) AS tweet_count,
       CASE WHEN neg = 0 THEN 1.0 ELSE pos::DOUBLE / (pos + neg)::DOUBLE END AS positive_ratio
FROM (
  SELECT keyword, date_trunc('hour', bt) AS hour_ts, sum(pos_cnt) AS pos, sum(neg_cnt) AS neg
  FROM (
    SELECT keyword, pos_cnt, neg_cnt,
      CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
           THEN coalesce(try_strptime(datetime, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(datetime, '%Y-%m-%d %H:%M:%S')) END AS bt
    FROM /*VALID_TALLIES*/ v
  ) x WHERE bt IS NOT NULL
  GROUP BY 1, 2
) t
