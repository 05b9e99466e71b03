WITH shares AS (
  SELECT *, n_urls / sum(n_urls) OVER (PARTITION BY category) AS share,
         row_number() OVER (PARTITION BY category ORDER BY n_urls DESC, source) AS pos
  FROM (SELECT category, source, count(DISTINCT url) AS n_urls
        FROM stored_articles
        WHERE source <> '' AND url <> ''
        GROUP BY ALL)
)
SELECT category, pos, source, n_urls, share,
       sum(share) OVER (PARTITION BY category ORDER BY pos) AS running_share
FROM shares
WHERE pos <= 10
