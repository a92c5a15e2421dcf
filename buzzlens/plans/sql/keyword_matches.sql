-- Messages mentioning a tracked keyword as a whole token, one row per pair.
SELECT DISTINCT message_id, keyword, ts AT TIME ZONE 'UTC' AS ts, received_at AT TIME ZONE 'UTC' AS received_at
FROM /*MATCHED*/ m
