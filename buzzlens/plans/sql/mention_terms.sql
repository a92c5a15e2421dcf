-- Raw '@' pieces of each distinct message.
SELECT message_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS term
FROM (SELECT DISTINCT message_id, string_split(text, '@') AS parts FROM messages WHERE text IS NOT NULL) t
