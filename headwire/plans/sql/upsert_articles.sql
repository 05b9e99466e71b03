SELECT category, publishedat, new_id, title, description, url, source, version
FROM {{key_history}}
WHERE age = 1
