-- Each distinct message labelled by the '@'-term model, IDF per arrival minute.
SELECT message_id, batch_id, first(label ORDER BY score DESC, label ASC) AS prediction
FROM (
  SELECT w.batch_id, w.message_id, c.label,
         round(c.log_prior + sum(w.weight * coalesce(f.log_theta, c.log_unseen)), 9) AS score
  FROM /*ARRIVAL_WEIGHTS*/ w
  CROSS JOIN /*NB_CLASSES*/ c
  LEFT JOIN /*NB_FEATURES*/ f ON f.label = c.label AND f.feature = w.feature
  GROUP BY w.batch_id, w.message_id, c.label, c.log_prior
) s
GROUP BY message_id, batch_id
