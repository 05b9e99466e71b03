SELECT seq, batch_id, reason, category, published_raw, url
FROM {{checked_records}}
WHERE reason IS NOT NULL
