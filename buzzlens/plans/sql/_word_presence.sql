SELECT DISTINCT message_id, lang, ts, {{norm:tok}} AS word
FROM (SELECT DISTINCT message_id, lang, ts, unnest(regexp_split_to_array(text, '\r\n|[\r\n ]')) AS tok
      FROM messages WHERE text IS NOT NULL) t
