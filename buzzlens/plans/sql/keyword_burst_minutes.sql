-- Minutes with more than three times a keyword's median matched volume.
WITH v AS (SELECT keyword, date_trunc('minute', received_at) AS batch_ts, count(*) AS tweet_cnt
           FROM /*MATCHED*/ m GROUP BY 1, 2),
med AS (SELECT keyword, median(tweet_cnt) AS median_cnt FROM v GROUP BY 1)
SELECT keyword, batch_ts, tweet_cnt, median_cnt FROM v JOIN med USING (keyword) WHERE tweet_cnt > 3 * median_cnt
