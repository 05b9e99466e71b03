SELECT category, row_number() OVER (PARTITION BY category ORDER BY publishedat, new_id) AS pos,
       publishedat, title, description, source, url
FROM stored_articles
QUALIFY pos <= 20
