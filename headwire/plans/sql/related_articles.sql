WITH articles AS (
  SELECT category, url, pos AS feed_pos, {{title_keywords}} AS words FROM {{newest_rows}}
), pairs AS (
  SELECT c.category, c.url, a.url AS related_url,
         len(list_intersect(c.words, a.words)) / len(list_distinct(c.words || a.words)) AS similarity
  FROM articles c
  JOIN articles a ON a.category = c.category AND a.url <> c.url
  WHERE c.feed_pos <= 20 AND list_has_any(c.words, a.words)
)
SELECT category, url,
       row_number() OVER (PARTITION BY category, url ORDER BY similarity DESC, related_url) AS pos,
       related_url, similarity
FROM pairs
QUALIFY pos <= 3
