SELECT *, count(*) OVER (PARTITION BY category, url) AS n_copies
FROM stored_articles
QUALIFY row_number() OVER (PARTITION BY category, url ORDER BY publishedat, new_id) = 1
