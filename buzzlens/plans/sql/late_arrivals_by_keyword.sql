-- Late matched messages per keyword and event-time hour.
SELECT keyword, make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS hour_ts,
       count(*) AS total,
       count(*) FILTER (WHERE lag_us > 600000000) AS late_10m,
       count(*) FILTER (WHERE lag_us > 3600000000) AS late_1h,
       CAST(floor(max(lag_us) / 1000000) AS BIGINT) AS max_lag_s
FROM (SELECT DISTINCT message_id, keyword, ts, epoch_us(received_at) - epoch_us(ts) AS lag_us FROM /*MATCHED*/ m) t
GROUP BY 1, 2
