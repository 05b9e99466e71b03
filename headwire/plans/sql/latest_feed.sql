SELECT category, pos, publishedat, title, description, source, url
FROM {{newest_rows}}
WHERE pos <= 20
