-- Per watchlist keyword: count, ratio, percent text and top six merged words.
WITH totals AS (
  SELECT w.keyword, coalesce(sum(v.pos_cnt), 0) AS P, coalesce(sum(v.neg_cnt), 0) AS N
  FROM (SELECT DISTINCT keyword FROM watchlist WHERE keyword IS NOT NULL) w
  LEFT JOIN /*VALID_TALLIES*/ v ON v.keyword = w.keyword
  GROUP BY w.keyword
), merged AS (
  SELECT keyword, word, row_number() OVER (PARTITION BY keyword ORDER BY cnt DESC, word ASC) AS rank
  FROM (SELECT d.keyword, d.word, sum(d.cnt) AS cnt
        FROM /*DECODED_CLOUDS*/ d JOIN /*FIRST_CLOUDS*/ f ON d.post_id = f.post_id GROUP BY 1, 2) s
), top AS (
  SELECT keyword, list(word ORDER BY rank) AS top_words FROM merged WHERE rank <= 6 GROUP BY keyword
)
SELECT t.keyword, CAST(P + N AS BIGINT) AS tweet_count,
       CASE WHEN N = 0 THEN 1.0 ELSE P::DOUBLE / (P + N)::DOUBLE END AS positive_ratio,
       CASE WHEN N = 0 THEN '100%' ELSE CAST((P::DOUBLE / (P + N)::DOUBLE) * 100.0 AS VARCHAR) || '%' END AS point,
       coalesce(top.top_words, CAST([] AS VARCHAR[])) AS top_words
FROM totals t LEFT JOIN top ON top.keyword = t.keyword
