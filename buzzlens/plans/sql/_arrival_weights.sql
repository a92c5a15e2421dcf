SELECT tf.batch_id, tf.message_id, tf.feature, tf.tf,
       tf.tf * ln((m.m + 1.0) / (df.df + 1.0)) AS weight
FROM (
  SELECT batch_id, message_id, feature, count(*) AS tf FROM (
    SELECT batch_id, message_id, CAST('0x' || substr(md5(term), 1, 5) AS BIGINT) AS feature FROM (
      SELECT batch_id, message_id, unnest(string_split(text, '@')) AS term FROM (
        SELECT DISTINCT message_id, text, CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) AS batch_id
        FROM messages WHERE text IS NOT NULL) r
    ) t
  ) u GROUP BY 1, 2, 3
) tf
JOIN (
  SELECT batch_id, feature, count(DISTINCT message_id) AS df FROM (
    SELECT batch_id, message_id, CAST('0x' || substr(md5(term), 1, 5) AS BIGINT) AS feature FROM (
      SELECT batch_id, message_id, unnest(string_split(text, '@')) AS term FROM (
        SELECT DISTINCT message_id, text, CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) AS batch_id
        FROM messages WHERE text IS NOT NULL) r
    ) t
  ) u GROUP BY 1, 2
) df USING (batch_id, feature)
JOIN (
  SELECT CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) AS batch_id, count(DISTINCT message_id) AS m
  FROM messages WHERE text IS NOT NULL GROUP BY 1
) m USING (batch_id)
