-- '@' terms of each labelled text hashed to 2^20 features and counted.
SELECT text_id, feature, count(*) AS tf FROM (
  SELECT text_id, CAST('0x' || substr(md5(term), 1, 5) AS BIGINT) AS feature
  FROM (SELECT text_id, unnest(string_split(text, '@')) AS term FROM labelled_texts WHERE text IS NOT NULL) t
) u GROUP BY 1, 2
