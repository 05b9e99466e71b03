WITH RECURSIVE sends AS MATERIALIZED (
  SELECT seq, category, url, sent_at,
         row_number() OVER (PARTITION BY category, url ORDER BY sent_at, seq) AS place,
         count(*) OVER (PARTITION BY category, url) AS n_sends
  FROM {{decoded_records}}
  WHERE category <> '' AND url IS NOT NULL
), passed AS (
  SELECT * FROM sends WHERE place = 1
  UNION ALL
  SELECT s.*
  FROM passed p
  JOIN sends s ON s.category = p.category AND s.url = p.url
              AND s.sent_at >= p.sent_at + INTERVAL 30 MINUTE
  QUALIFY s.place = min(s.place) OVER (PARTITION BY s.category, s.url)
)
SELECT seq, category, url, sent_at,
       lead(place, 1, n_sends + 1) OVER (PARTITION BY category, url ORDER BY place) - place - 1
         AS n_held
FROM passed
