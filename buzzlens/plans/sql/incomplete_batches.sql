-- Keyword minutes for which only one of tally and snapshot is stored.
WITH stored AS (
  SELECT keyword, datetime, 'tally' AS kind FROM /*VALID_TALLIES*/ v
  UNION ALL
  SELECT keyword, datetime, 'snapshot' FROM cloud_posts WHERE keyword IS NOT NULL AND related_keywords IS NOT NULL
), minutes AS (
  SELECT keyword, kind, date_trunc('minute', coalesce(
           try_strptime(datetime, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(datetime, '%Y-%m-%d %H:%M:%S'))) AS minute_ts
  FROM stored
  WHERE regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
)
SELECT keyword, minute_ts, CASE WHEN min(kind) = 'tally' THEN 'snapshot' ELSE 'tally' END AS missing
FROM minutes WHERE minute_ts IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT kind) = 1
