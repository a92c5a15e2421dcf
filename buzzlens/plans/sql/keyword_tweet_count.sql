-- Total message count per distinct watchlist keyword over valid tallies.
SELECT w.keyword, CAST(coalesce(sum(v.pos_cnt), 0) + coalesce(sum(v.neg_cnt), 0) AS BIGINT) AS tweet_count
FROM (SELECT DISTINCT keyword FROM watchlist WHERE keyword IS NOT NULL) w
LEFT JOIN /*VALID_TALLIES*/ v ON v.keyword = w.keyword
GROUP BY w.keyword
