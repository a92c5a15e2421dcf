-- Words whose counts in a keyword's messages stand out most against the other messages of its languages.
WITH own AS (SELECT DISTINCT keyword, message_id FROM /*MATCHED*/ m),
pool AS (SELECT DISTINCT k.keyword, m.message_id FROM messages m JOIN /*KEYWORDS*/ k ON m.lang = k.kw_lang
         WHERE m.text IS NOT NULL),
sizes AS (SELECT p.keyword, count(o.message_id)::DOUBLE AS m, (count(*) - count(o.message_id))::DOUBLE AS r
          FROM pool p LEFT JOIN own o USING (keyword, message_id) GROUP BY 1),
counts AS (SELECT p.keyword, w.word, count(o.message_id) AS a, count(*) - count(o.message_id) AS b
           FROM pool p JOIN /*WORD_PRESENCE*/ w USING (message_id) LEFT JOIN own o USING (keyword, message_id)
           WHERE w.word <> '' AND w.word <> p.keyword AND w.word NOT IN (SELECT word FROM /*EN_STOPS*/ s)
           GROUP BY 1, 2),
scored AS (SELECT keyword, word, a, 2 * (a * ln(a / (m * (a + b) / (m + r)))
             + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (r * (a + b) / (m + r))) END) AS score
           FROM counts JOIN sizes USING (keyword) WHERE a > m * (a + b) / (m + r))
SELECT * FROM (
  SELECT keyword, word, a AS msg_cnt, score, CAST(row_number() OVER (
    PARTITION BY keyword ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank FROM scored
) t WHERE rank <= 20
