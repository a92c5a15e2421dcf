-- One row per distinct message id (copies are identical rows).
SELECT DISTINCT message_id, ts AT TIME ZONE 'UTC' AS ts, received_at AT TIME ZONE 'UTC' AS received_at,
       lang, user_name, text
FROM messages
