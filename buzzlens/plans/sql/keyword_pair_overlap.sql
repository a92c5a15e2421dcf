-- Distinct messages mentioning both keywords of a pair.
WITH p AS (SELECT DISTINCT message_id, keyword FROM /*MATCHED*/ m)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS message_cnt
FROM p a JOIN p b ON a.message_id = b.message_id AND a.keyword < b.keyword
GROUP BY 1, 2
