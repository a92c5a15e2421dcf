SELECT m.message_id, m.ts, m.received_at, m.lang, m.text, k.keyword
FROM (
  SELECT message_id, ts, received_at, lang, text,
         unnest(list_distinct(regexp_split_to_array({{lower:text}}, '[^\p{L}\p{N}_]+'))) AS tok
  FROM messages WHERE text IS NOT NULL AND lang IS NOT NULL
) m
JOIN /*KEYWORDS*/ k ON m.tok = k.keyword AND m.lang = k.kw_lang
