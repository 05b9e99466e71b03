SELECT category, publishedat, new_id, title, description, url, source, version, write_id
FROM {{key_history}}
WHERE age = 1 AND write_id IS NOT NULL
