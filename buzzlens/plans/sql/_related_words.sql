SELECT keyword, word FROM (
  SELECT keyword, {{norm:tok}} AS word FROM (
    SELECT keyword, unnest(regexp_split_to_array(text, '\r\n|[\r\n ]')) AS tok
    FROM (SELECT DISTINCT message_id, keyword, text FROM /*MATCHED*/ m) d
  ) t
) w
WHERE word <> '' AND word <> keyword AND word NOT IN (SELECT word FROM /*EN_STOPS*/ s WHERE word IS NOT NULL)
