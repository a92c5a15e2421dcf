SELECT DISTINCT lower(trim(keyword)) AS keyword, lang AS kw_lang
FROM watchlist WHERE trim(keyword) <> '' AND lang IS NOT NULL
