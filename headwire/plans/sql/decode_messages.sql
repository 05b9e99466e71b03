SELECT seq, title, description, url, published_raw, source, category, publishedat, corrupt
FROM {{decoded_records}}
