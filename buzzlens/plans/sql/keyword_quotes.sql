-- Per keyword, the 5 texts that the word-term model finds most positive and most negative per word.
WITH rec AS (
  SELECT DISTINCT message_id, text FROM messages WHERE text IS NOT NULL
), terms AS (
  SELECT message_id, CAST('0x' || substr(md5({{norm:tok}}), 1, 5) AS BIGINT) AS feature
  FROM (SELECT message_id, unnest(regexp_split_to_array(text, '\r\n|[\r\n ]')) AS tok FROM rec) t
), idf AS (
  SELECT feature, ln(((SELECT count(*) FROM rec) + 1.0) / (count(DISTINCT message_id) + 1.0)) AS idf
  FROM terms GROUP BY 1
), score AS (
  SELECT t.message_id, c.label, c.log_prior + sum(i.idf * coalesce(f.log_theta, c.log_unseen)) AS score,
         count(*) AS n
  FROM terms t JOIN idf i USING (feature) CROSS JOIN /*WORD_NB_CLASSES*/ c
  LEFT JOIN /*WORD_NB_FEATURES*/ f ON f.label = c.label AND f.feature = t.feature
  GROUP BY 1, 2, c.log_prior
), strength AS (
  SELECT p.message_id, round((p.score - q.score) / p.n, 6) AS strength
  FROM score p JOIN score q USING (message_id) WHERE p.label = 1 AND q.label = 0
), quoted AS (
  SELECT keyword, text, min(message_id) AS message_id FROM /*MATCHED*/ m GROUP BY 1, 2
)
SELECT * FROM (
  SELECT keyword, CASE WHEN strength > 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label,
         CAST(row_number() OVER (PARTITION BY keyword, strength > 0
                                 ORDER BY abs(strength) DESC, message_id) AS INTEGER) AS rank,
         message_id, text, strength
  FROM quoted JOIN strength USING (message_id) WHERE strength <> 0
) r WHERE rank <= 5
