-- Arrival-minute batches filed under the keyword in force at their close.
SELECT b.batch_id, make_timestamp(b.batch_id * 60000000) AS batch_ts,
       coalesce((SELECT p.keyword FROM keyword_posts p
                 WHERE p.keyword IS NOT NULL AND epoch_us(p.posted_at) <= (b.batch_id + 1) * 60000000
                 ORDER BY p.posted_at DESC, p.post_id DESC LIMIT 1), 'OMG') AS keyword,
       b.message_cnt
FROM (SELECT CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) AS batch_id, count(*) AS message_cnt
      FROM messages GROUP BY 1) b
