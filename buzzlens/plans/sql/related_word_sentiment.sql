-- Positive and negative messages per keyword and word used with it, by the word-term model.
WITH labels AS (
SELECT message_id, batch_id, first(label ORDER BY score DESC, label ASC) AS prediction
FROM (
  SELECT w.batch_id, w.message_id, c.label,
         round(c.log_prior + sum(w.weight * coalesce(f.log_theta, c.log_unseen)), 9) AS score
  FROM /*WORD_ARRIVAL_WEIGHTS*/ w
  CROSS JOIN /*WORD_NB_CLASSES*/ c
  LEFT JOIN /*WORD_NB_FEATURES*/ f ON f.label = c.label AND f.feature = w.feature
  GROUP BY w.batch_id, w.message_id, c.label, c.log_prior
) s
GROUP BY message_id, batch_id
)
SELECT m.keyword, w.word, count(*) FILTER (WHERE l.prediction = 1) AS pos_cnt,
       count(*) FILTER (WHERE l.prediction <> 1) AS neg_cnt
FROM (SELECT DISTINCT keyword, message_id FROM /*MATCHED*/ x) m
JOIN labels l USING (message_id) JOIN /*WORD_PRESENCE*/ w USING (message_id)
WHERE w.word <> '' AND w.word <> m.keyword AND w.word NOT IN (SELECT word FROM /*EN_STOPS*/ s)
GROUP BY 1, 2
