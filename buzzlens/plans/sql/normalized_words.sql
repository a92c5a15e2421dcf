-- Normalised word tokens of each distinct message.
SELECT message_id, pos, {{norm:tok}} AS word FROM (
  SELECT message_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS tok
  FROM (SELECT DISTINCT message_id, regexp_split_to_array(text, '\r\n|[\r\n ]') AS parts
        FROM messages WHERE text IS NOT NULL) t
) u
