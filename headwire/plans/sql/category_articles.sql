SELECT category, publishedat, title, description, source, url
FROM stored_articles
WHERE category = 'health'
