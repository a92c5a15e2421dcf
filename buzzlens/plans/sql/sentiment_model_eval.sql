-- Confusion table of the '@'-term model trained on rows with text_id mod 5 <> 0
-- as one batch and scored on the held-out rows (text_id mod 5 = 0) as one batch.
WITH rows AS (
  SELECT text_id, label, text, ((text_id % 5) + 5) % 5 = 0 AS held_out
  FROM labelled_texts WHERE label IS NOT NULL AND text IS NOT NULL
), tf AS (
  SELECT text_id, label, held_out, feature, count(*) AS tf FROM (
    SELECT text_id, label, held_out, CAST('0x' || substr(md5(term), 1, 5) AS BIGINT) AS feature
    FROM (SELECT text_id, label, held_out, unnest(string_split(text, '@')) AS term FROM rows) t
  ) u GROUP BY 1, 2, 3, 4
), df AS (
  SELECT held_out, feature, count(*) AS df FROM tf GROUP BY 1, 2
), sz AS (
  SELECT held_out, count(*) AS m FROM rows GROUP BY 1
), w AS (
  SELECT tf.text_id, tf.label, tf.held_out, tf.feature, tf.tf * ln((sz.m + 1.0) / (df.df + 1.0)) AS weight
  FROM tf JOIN df USING (held_out, feature) JOIN sz USING (held_out)
), cls AS (
  SELECT c.label, ln((c.n_c + 1.0) / (n.N + 2.0)) AS log_prior, coalesce(x.W_c, 0) AS W_c
  FROM (SELECT label, count(*) AS n_c FROM rows WHERE NOT held_out GROUP BY 1) c
  CROSS JOIN (SELECT count(*) AS N FROM rows WHERE NOT held_out) n
  LEFT JOIN (SELECT label, sum(weight) AS W_c FROM w WHERE NOT held_out GROUP BY 1) x USING (label)
), theta AS (
  SELECT label, feature, sum(weight) AS w_cf FROM w WHERE NOT held_out GROUP BY 1, 2
), s AS (
  SELECT w.text_id, w.label AS truth, c.label,
         round(c.log_prior + sum(w.weight * ln((coalesce(t.w_cf, 0) + 1.0) / (c.W_c + 1048576.0))), 9) AS score
  FROM w CROSS JOIN cls c
  LEFT JOIN theta t ON t.label = c.label AND t.feature = w.feature
  WHERE w.held_out
  GROUP BY 1, 2, 3, c.log_prior
), p AS (
  SELECT text_id, truth, first(label ORDER BY score DESC, label ASC) AS prediction FROM s GROUP BY 1, 2
)
SELECT truth AS label, prediction, count(*) AS cnt FROM p GROUP BY 1, 2
