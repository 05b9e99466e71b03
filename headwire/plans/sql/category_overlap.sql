WITH listed AS (
  SELECT *, count(*) OVER (PARTITION BY category) AS n
  FROM (SELECT DISTINCT category, url FROM stored_articles WHERE url <> '')
)
SELECT a.category AS category_a, b.category AS category_b, a.n AS n_a, b.n AS n_b,
       count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS overlap
FROM listed a JOIN listed b ON a.url = b.url AND a.category < b.category
GROUP BY a.category, b.category, a.n, b.n
