-- Messages whose lower-cased text contains a tracked keyword anywhere.
SELECT DISTINCT m.message_id, k.keyword, m.ts AT TIME ZONE 'UTC' AS ts, m.received_at AT TIME ZONE 'UTC' AS received_at
FROM messages m JOIN /*KEYWORDS*/ k
  ON m.lang = k.kw_lang AND contains({{lower:m.text}}, k.keyword)
WHERE m.text IS NOT NULL
