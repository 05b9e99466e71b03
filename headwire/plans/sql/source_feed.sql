WITH newest AS (
  SELECT * FROM stored_articles
  WHERE source IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY category, source, url
                             ORDER BY publishedat DESC, new_id DESC) = 1
)
SELECT category, source,
       row_number() OVER (PARTITION BY category, source
                          ORDER BY publishedat DESC, new_id DESC) AS pos,
       publishedat, title, description, url
FROM newest
QUALIFY pos <= 20
