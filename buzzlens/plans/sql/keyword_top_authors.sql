-- The ten authors with most of a keyword's messages.
WITH m AS (SELECT DISTINCT x.keyword, x.message_id, y.user_name FROM /*MATCHED*/ x JOIN messages y USING (message_id)),
n AS (SELECT keyword, user_name, count(*) AS msg_cnt, sum(count(*)) OVER (PARTITION BY keyword) AS total
      FROM m GROUP BY 1, 2)
SELECT keyword, user_name, msg_cnt, msg_cnt / total AS share, CAST(row_number() OVER (
         PARTITION BY keyword ORDER BY msg_cnt DESC, user_name) AS INTEGER) AS rank
FROM n WHERE user_name IS NOT NULL QUALIFY rank <= 10
