WITH newest AS (
  SELECT * FROM {{stream_ingest}}
  QUALIFY row_number() OVER (PARTITION BY category, url ORDER BY publishedat DESC, seq DESC) = 1
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY publishedat DESC, seq DESC) AS pos,
       seq, publishedat, title, description, source, url
FROM newest
QUALIFY pos <= 20
