-- Per class, the twenty words whose feature's log_theta most exceeds the other
-- class's, under the word-term model fitted with empty words dropped.
WITH rows AS (
  SELECT text_id, label, text FROM labelled_texts WHERE label IS NOT NULL AND text IS NOT NULL
), words AS (
  SELECT text_id, label, word, CAST('0x' || substr(md5(word), 1, 5) AS BIGINT) AS feature
  FROM (SELECT text_id, label, {{norm:tok}} AS word
        FROM (SELECT text_id, label, unnest(regexp_split_to_array(text, '\r\n|[\r\n ]')) AS tok
              FROM rows) t) u
  WHERE word <> ''
), tf AS (
  SELECT text_id, label, feature, count(*) AS tf FROM words GROUP BY 1, 2, 3
), df AS (
  SELECT feature, count(*) AS df FROM tf GROUP BY 1
), w AS (
  SELECT tf.label, tf.feature, tf.tf * ln((n.N + 1.0) / (df.df + 1.0)) AS weight
  FROM tf JOIN df USING (feature) CROSS JOIN (SELECT count(*) AS N FROM rows) n
), cls AS (
  SELECT l.label, coalesce(x.W_c, 0) AS W_c
  FROM (SELECT DISTINCT label FROM rows) l
  LEFT JOIN (SELECT label, sum(weight) AS W_c FROM w GROUP BY 1) x USING (label)
), theta AS (
  SELECT c.label, f.feature, ln((coalesce(x.w_cf, 0) + 1.0) / (c.W_c + 1048576.0)) AS log_theta
  FROM cls c CROSS JOIN (SELECT DISTINCT feature FROM w) f
  LEFT JOIN (SELECT label, feature, sum(weight) AS w_cf FROM w GROUP BY 1, 2) x
    ON x.label = c.label AND x.feature = f.feature
), scored AS (
  SELECT a.label, a.feature, a.log_theta - b.log_theta AS score
  FROM theta a JOIN theta b ON a.feature = b.feature AND a.label <> b.label
), ranked AS (
  SELECT s.label, d.word, s.score,
         CAST(row_number() OVER (PARTITION BY s.label ORDER BY s.score DESC, d.word ASC) AS INTEGER) AS rank
  FROM scored s JOIN (SELECT DISTINCT word, feature FROM words) d USING (feature)
)
SELECT label, word, score, rank FROM ranked WHERE rank <= 20
