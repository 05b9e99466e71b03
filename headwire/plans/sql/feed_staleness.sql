WITH latest AS {{latest_feed}}, page AS (
  SELECT p.category, count(*) AS n_shown, count(l.pos) AS n_shared,
         max(p.publishedat) AS newest_shown
  FROM {{first_page_feed}} p
  LEFT JOIN latest l ON l.category = p.category AND l.url IS NOT DISTINCT FROM p.url
  GROUP BY p.category
)
SELECT category, count(*) AS n_rows, n_shown, n_latest, n_shared, newest_shown,
       count(*) FILTER (publishedat > newest_shown) AS n_hidden_newer
FROM stored_articles
JOIN page USING (category)
JOIN (SELECT category, count(*) AS n_latest FROM latest GROUP BY category) USING (category)
GROUP BY ALL
