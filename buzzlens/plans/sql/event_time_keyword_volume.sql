-- On-time matched rows (arrived at most 10 minutes after ts) per keyword and event minute.
SELECT keyword, make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AS minute_ts,
       count(*) AS msg_cnt
FROM /*MATCHED*/ m
WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000
GROUP BY 1, 2
