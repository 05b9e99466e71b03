-- What a redelivery adds, without the random ids.
SELECT category, publishedat, title, description, url, source
FROM (SELECT *, {{publish_time}} AS publishedat FROM {{fetched_articles}})
ANTI JOIN stored_articles USING (category, url)
WHERE url IS NOT NULL AND publishedat IS NOT NULL AND category <> ''
QUALIFY row_number() OVER (PARTITION BY category, url
                           ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
