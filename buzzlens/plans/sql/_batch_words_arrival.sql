SELECT w.keyword, w.batch_id, CASE WHEN s.word IS NOT NULL THEN '' ELSE w.word END AS word
FROM (
  SELECT keyword, batch_id, {{norm:tok}} AS word FROM (
    SELECT keyword, CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) AS batch_id,
           unnest(regexp_split_to_array(text, '\r\n|[\r\n ]')) AS tok
    FROM /*MATCHED*/ m
  ) t
) w LEFT JOIN /*EN_STOPS*/ s ON w.word = s.word
