-- The earliest record of each URL in each batch, with its id.
SELECT *, lpad(seq::VARCHAR, 20, '0') AS new_id
FROM {{checked_records}}
QUALIFY row_number() OVER (PARTITION BY batch_id, url ORDER BY seq) = 1
