-- All snapshots per keyword merged; top 20 words.
SELECT keyword, word, cnt, rank FROM (
  SELECT keyword, word, cnt,
         CAST(row_number() OVER (PARTITION BY keyword ORDER BY cnt DESC, word ASC) AS INTEGER) AS rank
  FROM (SELECT keyword, word, CAST(sum(cnt) AS BIGINT) AS cnt
        FROM /*DECODED_CLOUDS*/ d WHERE keyword IS NOT NULL GROUP BY 1, 2) s
) t WHERE rank <= 20
