SELECT category, url, seq, batch_id, publishedat, title, source
FROM {{decoded_records}}
WHERE storable AND url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category, url ORDER BY batch_id, seq) = 1
