-- Every state of every key: its stored row, which has no version, and its valid writes.
SELECT *, row_number() OVER (PARTITION BY category, publishedat, new_id
                             ORDER BY version DESC NULLS LAST, write_id DESC) AS age
FROM (SELECT * FROM stored_articles
      UNION ALL BY NAME
      SELECT DISTINCT * FROM article_writes
      WHERE category <> '' AND publishedat IS NOT NULL AND new_id IS NOT NULL)
