-- Word counts per keyword and event-time minute; stop words count as ''.
SELECT keyword, batch_id, make_timestamp(batch_id * 60000000) AS batch_ts, word, count(*) AS cnt
FROM /*BATCH_WORDS_TS*/ b
GROUP BY keyword, batch_id, word
