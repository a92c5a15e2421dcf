-- Top 20 words per keyword over its distinct matched messages.
SELECT keyword, word, cnt, rank FROM (
  SELECT keyword, word, cnt,
         CAST(row_number() OVER (PARTITION BY keyword ORDER BY cnt DESC, word ASC) AS INTEGER) AS rank
  FROM (SELECT keyword, word, count(*) AS cnt FROM /*RELATED_WORDS*/ r GROUP BY 1, 2) c
) t WHERE rank <= 20
