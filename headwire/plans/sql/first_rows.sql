-- The first stored row per category and URL.
SELECT * FROM stored_articles
QUALIFY row_number() OVER (PARTITION BY category, url ORDER BY publishedat, new_id) = 1
