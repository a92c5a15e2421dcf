-- Each distinct message with its arrival-minute batch.
SELECT DISTINCT message_id, CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) AS batch_id,
       make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) * 60000000) AS batch_ts
FROM messages
