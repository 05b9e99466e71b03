WITH shown AS (
  SELECT *, count(*) OVER (PARTITION BY category) AS n_shown,
         TIMESTAMPTZ '2024-03-17 12:00:00+00' AS as_of
  FROM {{first_page_feed}}
)
SELECT category, pos, n_shown, publishedat, label, title, summary, source, url, time_ago, color,
       shade
FROM {{shown_cards}}
