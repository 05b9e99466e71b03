SELECT seq, category, publishedat, new_id, title, description, url, source
FROM {{batch_survivors}}
WHERE storable
