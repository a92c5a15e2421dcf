-- Words in only one of the top 20s of two successive days with words.
WITH n AS (SELECT keyword, CAST(posted_at AS DATE) AS day, word, sum(cnt) AS cnt FROM /*DECODED_CLOUDS*/ c
           WHERE keyword IS NOT NULL GROUP BY 1, 2, 3),
top AS (SELECT keyword, day, word, CAST(row_number() OVER (
          PARTITION BY keyword, day ORDER BY cnt DESC, word) AS INTEGER) AS rank FROM n QUALIFY rank <= 20),
days AS (SELECT keyword, day, lag(day) OVER (PARTITION BY keyword ORDER BY day) AS before
         FROM (SELECT DISTINCT keyword, day FROM n) d QUALIFY before IS NOT NULL),
pairs AS (SELECT d.keyword, d.day, t.word, t.rank, 'entered' AS change, d.before AS other
          FROM days d JOIN top t USING (keyword, day)
          UNION ALL
          SELECT d.keyword, d.day, t.word, t.rank, 'left', d.day
          FROM days d JOIN top t ON t.keyword = d.keyword AND t.day = d.before)
SELECT keyword, day, word, change, rank FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM top t WHERE t.keyword = p.keyword AND t.day = p.other AND t.word = p.word)
