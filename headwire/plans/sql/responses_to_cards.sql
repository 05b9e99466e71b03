WITH survivors AS (
  SELECT * EXCLUDE (pos), pos AS place, {{publish_time}} AS publishedat
  FROM {{fetched_articles}}
  QUALIFY row_number() OVER (PARTITION BY poll_id, url ORDER BY response_id, pos) = 1
), stored AS (
  SELECT *, row_number() OVER (ORDER BY publishedat DESC, response_id DESC, place DESC) AS age
  FROM survivors
  WHERE publishedat IS NOT NULL AND category <> ''
), shown AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY age) AS pos,
         TIMESTAMPTZ '2024-03-18 00:00:00+00' AS as_of
  FROM (SELECT * FROM stored QUALIFY age = min(age) OVER (PARTITION BY category, url))
)
SELECT category, pos, publishedat, label, title, summary, source, url, time_ago, color, shade
FROM {{shown_cards}}
WHERE pos <= 20
