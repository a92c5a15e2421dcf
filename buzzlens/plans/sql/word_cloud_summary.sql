-- First 50 snapshots per keyword merged; top 20 words.
SELECT keyword, word, cnt, rank FROM (
  SELECT keyword, word, cnt,
         CAST(row_number() OVER (PARTITION BY keyword ORDER BY cnt DESC, word ASC) AS INTEGER) AS rank
  FROM (SELECT d.keyword, d.word, CAST(sum(d.cnt) AS BIGINT) AS cnt
        FROM /*DECODED_CLOUDS*/ d JOIN /*FIRST_CLOUDS*/ f ON d.post_id = f.post_id
        GROUP BY 1, 2) s
) t WHERE rank <= 20
