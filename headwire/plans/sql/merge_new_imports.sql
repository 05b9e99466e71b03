WITH chosen AS (
  SELECT category, date_trunc('millisecond', published_at) AS publishedat,
         'import-' || sha256(url) AS new_id, title, description, url, source
  FROM article_imports
  WHERE published_at IS NOT NULL AND category <> '' AND url <> ''
  QUALIFY row_number() OVER (
    PARTITION BY category, url
    ORDER BY publishedat DESC, title DESC NULLS LAST, description DESC NULLS LAST,
             source DESC NULLS LAST) = 1
), accepted AS (
  SELECT c.*, if(newest IS NULL, 'added', 'replaced') AS origin
  FROM chosen c
  LEFT JOIN (SELECT category, url, max(publishedat) AS newest FROM stored_articles GROUP BY ALL)
    USING (category, url)
  WHERE newest IS NULL OR publishedat > newest
)
SELECT *, 'kept' AS origin FROM stored_articles ANTI JOIN accepted USING (category, url)
UNION ALL BY NAME
SELECT * FROM accepted
