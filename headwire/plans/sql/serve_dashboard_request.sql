WITH articles AS {{upsert_articles}},
requests (request_no, wanted, publisher) AS (
  VALUES (CAST(1 AS BIGINT), 'health', NULL), (2, 'entertainment', NULL),
         (3, 'health', 'Sewuv Wire'), (4, 'Sports', NULL), (5, 'travel', NULL)
), pages AS (
  SELECT *, row_number() OVER (PARTITION BY request_no ORDER BY publishedat, new_id) AS place
  FROM requests JOIN articles ON category = wanted AND (publisher IS NULL OR source = publisher)
  QUALIFY place <= 20
)
SELECT request_no, category, row_number() OVER (PARTITION BY request_no ORDER BY place DESC) AS pos,
       count(*) OVER (PARTITION BY request_no) AS n_shown,
       publishedat, title, description, source, url,
       (SELECT string_agg(DISTINCT category, ',' ORDER BY category) FROM articles) AS selector
FROM (SELECT * FROM pages QUALIFY place = min(place) OVER (PARTITION BY request_no, url))
