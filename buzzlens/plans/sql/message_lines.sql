-- Lines of each distinct message.
SELECT message_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS line_no, unnest(parts) AS line
FROM (SELECT DISTINCT message_id, regexp_split_to_array(text, '\r\n|[\r\n]') AS parts
      FROM messages WHERE text IS NOT NULL) t
