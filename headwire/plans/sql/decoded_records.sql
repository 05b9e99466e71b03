-- Topic records with their message fields.
WITH fields AS (
  SELECT seq, batch_id, sent_at,
         doc ->> '$.title' AS title,
         doc ->> '$.description' AS description,
         doc ->> '$.url' AS url,
         doc ->> '$.publishedAt' AS published_raw,
         doc ->> '$.source' AS source,
         doc ->> '$.category' AS category,
         doc IS NULL AND value IS NOT NULL AND coalesce(regexp_matches(text, '\S'), true) AS corrupt
  FROM {{record_objects}}
)
SELECT *, publishedat IS NOT NULL AND coalesce(category, '') <> '' AS storable
FROM (SELECT *, {{publish_time}} AS publishedat FROM fields)
