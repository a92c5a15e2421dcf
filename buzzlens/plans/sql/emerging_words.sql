-- Words whose counts in an hour stand out most against the 24 hours before.
WITH words AS (SELECT message_id, CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) AS hour, word
               FROM /*WORD_PRESENCE*/ w WHERE lang = 'en'),
msgs AS (SELECT hour, count(DISTINCT message_id)::DOUBLE AS n FROM words GROUP BY 1),
sizes AS (SELECT a.hour, a.n AS m, sum(b.n) AS r
          FROM msgs a JOIN msgs b ON b.hour BETWEEN a.hour - 24 AND a.hour - 1 GROUP BY 1, 2),
n AS (SELECT hour, word, count(*) AS n FROM words WHERE word <> ''
        AND word NOT IN (SELECT word FROM /*EN_STOPS*/ s) AND word NOT IN (SELECT keyword FROM /*KEYWORDS*/ k)
      GROUP BY 1, 2),
counts AS (SELECT a.hour, a.word, a.n AS a, coalesce(sum(b.n), 0) AS b
           FROM n a LEFT JOIN n b ON b.word = a.word AND b.hour BETWEEN a.hour - 24 AND a.hour - 1
           GROUP BY 1, 2, 3),
scored AS (SELECT *, 2 * (a * ln(a / (m * (a + b) / (m + r)))
             + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (r * (a + b) / (m + r))) END) AS score
           FROM counts JOIN sizes USING (hour) WHERE a > m * (a + b) / (m + r))
SELECT make_timestamp(hour * 3600000000) AS hour_ts, word, msg_cnt, prev_cnt, score, rank FROM (
  SELECT hour, word, a AS msg_cnt, CAST(b AS BIGINT) AS prev_cnt, score, CAST(row_number() OVER (
    PARTITION BY hour ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank FROM scored
) t WHERE rank <= 20
