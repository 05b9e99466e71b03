WITH pages AS (
  SELECT response_id, run_id, category, page_no, list_distinct(list(url)) AS urls
  FROM {{page_urls}}
  GROUP BY ALL
), compared AS (
  SELECT *, coalesce(lag(urls) OVER earlier, []) AS preceding_urls,
         coalesce(flatten(list(urls) OVER earlier), []) AS seen_urls
  FROM pages
  WINDOW earlier AS (PARTITION BY run_id, category ORDER BY page_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT response_id, run_id, category, len(urls) AS n_urls,
       len([u FOR u IN urls IF NOT list_contains(preceding_urls, u)]) AS n_entered,
       len([u FOR u IN preceding_urls IF NOT list_contains(urls, u)]) AS n_left,
       len([u FOR u IN urls IF NOT list_contains(seen_urls, u)]) AS n_first_time
FROM compared
