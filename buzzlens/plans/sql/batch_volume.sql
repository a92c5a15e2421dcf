-- Matched rows per keyword and arrival minute, redeliveries counted.
SELECT keyword, batch_id, make_timestamp(batch_id * 60000000) AS batch_ts, count(*) AS tweet_cnt
FROM (SELECT keyword, CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) AS batch_id FROM /*MATCHED*/ m) t
GROUP BY keyword, batch_id
