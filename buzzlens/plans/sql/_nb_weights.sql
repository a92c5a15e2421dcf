SELECT tf.label, tf.feature, tf.tf * ln((n.N + 1.0) / (df.df + 1.0)) AS weight
FROM (
  SELECT text_id, label, feature, count(*) AS tf FROM (
    SELECT text_id, label, CAST('0x' || substr(md5(term), 1, 5) AS BIGINT) AS feature
    FROM (SELECT text_id, label, unnest(string_split(text, '@')) AS term
          FROM labelled_texts WHERE label IS NOT NULL AND text IS NOT NULL) t
  ) u GROUP BY 1, 2, 3
) tf
JOIN (
  SELECT feature, count(DISTINCT text_id) AS df FROM (
    SELECT text_id, CAST('0x' || substr(md5(term), 1, 5) AS BIGINT) AS feature
    FROM (SELECT text_id, unnest(string_split(text, '@')) AS term
          FROM labelled_texts WHERE label IS NOT NULL AND text IS NOT NULL) t
  ) u GROUP BY feature
) df ON df.feature = tf.feature
CROSS JOIN (SELECT count(*) AS N FROM labelled_texts WHERE label IS NOT NULL AND text IS NOT NULL) n
