-- Per keyword and event-time minute: top 22 words, then '' and the keyword dropped.
SELECT keyword, batch_id, make_timestamp(batch_id * 60000000) AS batch_ts, word, cnt, rank
FROM (
  SELECT keyword, batch_id, word, cnt,
         CAST(row_number() OVER (PARTITION BY keyword, batch_id ORDER BY cnt DESC, word ASC) AS INTEGER) AS rank
  FROM (SELECT keyword, batch_id, word, count(*) AS cnt FROM /*BATCH_WORDS_TS*/ b GROUP BY 1, 2, 3) c
) r
WHERE rank <= 22 AND word <> '' AND word <> keyword
