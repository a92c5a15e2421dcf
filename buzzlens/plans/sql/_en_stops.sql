SELECT DISTINCT unnest(CAST(json(body) AS VARCHAR[])) AS word
FROM stop_lists
WHERE lang = 'en' AND json_valid(body) AND json_type(body) = 'ARRAY'
  AND NOT list_contains(list_transform(CAST(json(body) AS JSON[]), lambda x: json_type(x) = 'VARCHAR'), false)
