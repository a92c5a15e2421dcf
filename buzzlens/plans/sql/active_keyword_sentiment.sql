-- Sentiment per arrival minute over all messages with text (repeats count
-- again), filed under the keyword in force when the minute closes.
WITH rec AS (
  SELECT row_number() OVER () AS rid, text,
         CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) AS batch_id
  FROM messages WHERE text IS NOT NULL
), tf AS (
  SELECT rid, batch_id, feature, count(*) AS tf FROM (
    SELECT rid, batch_id, CAST('0x' || substr(md5(term), 1, 5) AS BIGINT) AS feature
    FROM (SELECT rid, batch_id, unnest(string_split(text, '@')) AS term FROM rec) t
  ) u GROUP BY 1, 2, 3
), df AS (
  SELECT batch_id, feature, count(*) AS df FROM tf GROUP BY 1, 2
), sz AS (
  SELECT batch_id, count(*) AS m FROM rec GROUP BY 1
), w AS (
  SELECT tf.rid, tf.batch_id, tf.feature, tf.tf * ln((sz.m + 1.0) / (df.df + 1.0)) AS weight
  FROM tf JOIN df USING (batch_id, feature) JOIN sz USING (batch_id)
), s AS (
  SELECT w.rid, w.batch_id, c.label,
         round(c.log_prior + sum(w.weight * coalesce(f.log_theta, c.log_unseen)), 9) AS score
  FROM w CROSS JOIN /*NB_CLASSES*/ c
  LEFT JOIN /*NB_FEATURES*/ f ON f.label = c.label AND f.feature = w.feature
  GROUP BY 1, 2, 3, c.log_prior
), p AS (
  SELECT rid, batch_id, first(label ORDER BY score DESC, label ASC) AS prediction FROM s GROUP BY 1, 2
), t AS (
  SELECT batch_id, count(*) FILTER (WHERE prediction = 1.0) AS pos_cnt,
         count(*) FILTER (WHERE prediction <> 1.0) AS neg_cnt
  FROM p GROUP BY 1
)
SELECT t.batch_id, make_timestamp(t.batch_id * 60000000) AS batch_ts,
       coalesce((SELECT k.keyword FROM keyword_posts k
                 WHERE k.keyword IS NOT NULL AND epoch_us(k.posted_at) <= (t.batch_id + 1) * 60000000
                 ORDER BY k.posted_at DESC, k.post_id DESC LIMIT 1), 'OMG') AS keyword,
       t.pos_cnt, t.neg_cnt
FROM t
