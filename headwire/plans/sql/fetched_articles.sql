-- One row per article of each distinct response.
SELECT response_id, pos, run_id, poll_id, fetched_at, category,
       article ->> '$.title' AS title,
       article ->> '$.description' AS description,
       article ->> '$.url' AS url,
       article ->> '$.publishedAt' AS published_raw,
       article ->> '$.source.name' AS source
FROM (SELECT *, unnest(articles) AS article, generate_subscripts(articles, 1) AS pos
      FROM {{read_responses}})
