SELECT CASE grouping(category, publish_date, source)
         WHEN 0 THEN 'source' WHEN 1 THEN 'day' WHEN 3 THEN 'category' ELSE 'all'
       END AS grain,
       category, publish_date, source, count(*) AS n_rows, count(DISTINCT url) AS n_urls
FROM (SELECT *, publishedat::DATE AS publish_date FROM stored_articles)
GROUP BY ROLLUP (category, publish_date, source)
HAVING count(*) > 0
