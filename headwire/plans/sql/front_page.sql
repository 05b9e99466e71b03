WITH newest AS (
  SELECT * FROM stored_articles
  WHERE url <> ''
  QUALIFY row_number() OVER (PARTITION BY url
                             ORDER BY publishedat DESC, new_id DESC, category DESC) = 1
), listed AS (
  SELECT url, string_agg(DISTINCT category, ',' ORDER BY category) AS categories
  FROM stored_articles
  GROUP BY url
)
SELECT publishedat::DATE AS publish_date,
       row_number() OVER (PARTITION BY publishedat::DATE ORDER BY publishedat DESC, url) AS pos,
       url, publishedat, title, source, categories
FROM newest JOIN listed USING (url)
QUALIFY pos <= 20
