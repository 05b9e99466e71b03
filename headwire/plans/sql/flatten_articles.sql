SELECT response_id, pos, title, description, url, published_raw, source, category
FROM {{fetched_articles}}
