-- Accepted tallies, typed, with the datetime read as UTC (else null).
SELECT post_id, posted_at AT TIME ZONE 'UTC' AS posted_at, keyword, pos_cnt, neg_cnt, datetime,
  CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
       THEN coalesce(try_strptime(datetime, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(datetime, '%Y-%m-%d %H:%M:%S')) END AS batch_ts
FROM /*VALID_TALLIES*/ v
