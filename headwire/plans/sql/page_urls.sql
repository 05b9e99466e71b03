-- The URLs of each page, with the page's number in its run and category.
SELECT response_id, run_id, category, fetched_at, url, min(pos) AS pos,
       dense_rank() OVER (PARTITION BY run_id, category ORDER BY fetched_at, response_id) AS page_no
FROM {{fetched_articles}}
GROUP BY response_id, run_id, category, fetched_at, url
