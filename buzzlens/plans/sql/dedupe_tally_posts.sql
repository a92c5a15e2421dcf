-- One valid tally per (keyword, datetime, pos_cnt, neg_cnt): the first post.
SELECT min(post_id) AS post_id, keyword, pos_cnt, neg_cnt, datetime
FROM /*VALID_TALLIES*/ v
GROUP BY keyword, datetime, pos_cnt, neg_cnt
