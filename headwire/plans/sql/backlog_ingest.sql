SELECT seq, category, publishedat, new_id, title, description, url, source
FROM {{batch_survivors}}
QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq) = 1 AND storable
