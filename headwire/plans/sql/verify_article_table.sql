WITH upserted AS (SELECT * EXCLUDE (version) FROM {{upsert_articles}})
SELECT category, count(*) AS n_rows, count(DISTINCT url) AS n_urls,
       min(publishedat) AS first_published, max(publishedat) AS last_published
FROM (WITH stored_articles AS (SELECT * FROM upserted) SELECT * FROM {{merge_new_imports}})
WHERE publishedat >= TIMESTAMPTZ '2024-03-10 00:00:00+00'
GROUP BY category
