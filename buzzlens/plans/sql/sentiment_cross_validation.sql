-- Five-fold cross-validated accuracy (fold = text_id mod 5) of the '@'-term
-- model: each fold is scored as one batch by a model fitted on the other four.
WITH rows AS (
  SELECT text_id, label, text, CAST(((text_id % 5) + 5) % 5 AS INTEGER) AS fold
  FROM labelled_texts WHERE label IS NOT NULL AND text IS NOT NULL
), parts AS (
  SELECT 'train' AS part, m.model, r.text_id, r.label, r.text
  FROM rows r CROSS JOIN (SELECT CAST(range AS INTEGER) AS model FROM range(5)) m WHERE r.fold <> m.model
  UNION ALL
  SELECT 'test', fold, text_id, label, text FROM rows
), tf AS (
  SELECT part, model, text_id, label, feature, count(*) AS tf FROM (
    SELECT part, model, text_id, label, CAST('0x' || substr(md5(term), 1, 5) AS BIGINT) AS feature
    FROM (SELECT part, model, text_id, label, unnest(string_split(text, '@')) AS term FROM parts) t
  ) u GROUP BY 1, 2, 3, 4, 5
), df AS (
  SELECT part, model, feature, count(*) AS df FROM tf GROUP BY 1, 2, 3
), sz AS (
  SELECT part, model, count(*) AS m FROM parts GROUP BY 1, 2
), w AS (
  SELECT tf.part, tf.model, tf.text_id, tf.label, tf.feature,
         tf.tf * ln((sz.m + 1.0) / (df.df + 1.0)) AS weight
  FROM tf JOIN df USING (part, model, feature) JOIN sz USING (part, model)
), cls AS (
  SELECT c.model, c.label, ln((c.n_c + 1.0) / (n.N + 2.0)) AS log_prior, coalesce(x.W_c, 0) AS W_c
  FROM (SELECT model, label, count(*) AS n_c FROM parts WHERE part = 'train' GROUP BY 1, 2) c
  JOIN (SELECT model, count(*) AS N FROM parts WHERE part = 'train' GROUP BY 1) n USING (model)
  LEFT JOIN (SELECT model, label, sum(weight) AS W_c FROM w WHERE part = 'train' GROUP BY 1, 2) x
    USING (model, label)
), theta AS (
  SELECT model, label, feature, sum(weight) AS w_cf FROM w WHERE part = 'train' GROUP BY 1, 2, 3
), s AS (
  SELECT w.model, w.text_id, w.label AS truth, c.label,
         round(c.log_prior + sum(w.weight * ln((coalesce(t.w_cf, 0) + 1.0) / (c.W_c + 1048576.0))), 9) AS score
  FROM w JOIN cls c ON c.model = w.model
  LEFT JOIN theta t ON t.model = c.model AND t.label = c.label AND t.feature = w.feature
  WHERE w.part = 'test'
  GROUP BY 1, 2, 3, 4, c.log_prior
), p AS (
  SELECT model, text_id, truth, first(label ORDER BY score DESC, label ASC) AS prediction FROM s GROUP BY 1, 2, 3
)
SELECT model AS fold, count(*) AS n, count(*) FILTER (WHERE prediction = truth) AS correct,
       count(*) FILTER (WHERE prediction = truth) / count(*) AS accuracy
FROM p GROUP BY 1
