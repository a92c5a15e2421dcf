-- Keyword sentiment tallies per event-time minute; every matched row is a
-- record (redeliveries count again), IDF refitted per keyword and minute.
WITH rec AS (
  SELECT row_number() OVER () AS rid, keyword, text,
         CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS batch_id
  FROM /*MATCHED*/ m
), tf AS (
  SELECT rid, keyword, batch_id, feature, count(*) AS tf FROM (
    SELECT rid, keyword, batch_id, CAST('0x' || substr(md5(term), 1, 5) AS BIGINT) AS feature
    FROM (SELECT rid, keyword, batch_id, unnest(string_split(text, '@')) AS term FROM rec) t
  ) u GROUP BY 1, 2, 3, 4
), df AS (
  SELECT keyword, batch_id, feature, count(*) AS df FROM tf GROUP BY 1, 2, 3
), sz AS (
  SELECT keyword, batch_id, count(*) AS m FROM rec GROUP BY 1, 2
), w AS (
  SELECT tf.rid, tf.keyword, tf.batch_id, tf.feature, tf.tf * ln((sz.m + 1.0) / (df.df + 1.0)) AS weight
  FROM tf JOIN df USING (keyword, batch_id, feature) JOIN sz USING (keyword, batch_id)
), s AS (
  SELECT w.rid, w.keyword, w.batch_id, c.label,
         round(c.log_prior + sum(w.weight * coalesce(f.log_theta, c.log_unseen)), 9) AS score
  FROM w CROSS JOIN /*NB_CLASSES*/ c
  LEFT JOIN /*NB_FEATURES*/ f ON f.label = c.label AND f.feature = w.feature
  GROUP BY 1, 2, 3, 4, c.log_prior
), p AS (
  SELECT rid, keyword, batch_id, first(label ORDER BY score DESC, label ASC) AS prediction FROM s GROUP BY 1, 2, 3
)
SELECT keyword, batch_id, make_timestamp(batch_id * 60000000) AS batch_ts,
       count(*) FILTER (WHERE prediction = 1.0) AS pos_cnt,
       count(*) FILTER (WHERE prediction <> 1.0) AS neg_cnt
FROM p GROUP BY keyword, batch_id
