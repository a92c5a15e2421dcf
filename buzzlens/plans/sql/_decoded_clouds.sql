SELECT post_id, keyword, posted_at, word, cnt FROM (
  SELECT post_id, keyword, posted_at, word, cnt, pos,
         max(pos) OVER (PARTITION BY post_id, word) AS last_pos
  FROM (
    SELECT post_id, keyword, posted_at,
           substr(k, 2, length(k) - 2) AS word, TRY_CAST(v AS BIGINT) AS cnt,
           pos, min(TRY_CAST(v AS BIGINT) IS NOT NULL) OVER (PARTITION BY post_id) AS all_ok
    FROM (
      SELECT post_id, keyword, posted_at,
             unnest(regexp_extract_all(related_keywords, '(''[^''\\]*''|"[^"\\]*")\s*:\s*(-?[0-9]+)', 1)) AS k,
             unnest(regexp_extract_all(related_keywords, '(''[^''\\]*''|"[^"\\]*")\s*:\s*(-?[0-9]+)', 2)) AS v,
             generate_subscripts(regexp_extract_all(related_keywords, '(''[^''\\]*''|"[^"\\]*")\s*:\s*(-?[0-9]+)', 1), 1) AS pos
      FROM cloud_posts
      WHERE regexp_full_match(related_keywords,
        '\s*\{\s*(?:(?:''[^''\\]*''|"[^"\\]*")\s*:\s*-?[0-9]+(?:\s*,\s*(?:''[^''\\]*''|"[^"\\]*")\s*:\s*-?[0-9]+)*)?\s*\}\s*')
    ) p
  ) q WHERE all_ok
) r WHERE pos = last_pos
