WITH marked AS (
  SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY url ORDER BY sent_at) + INTERVAL 30 MINUTE
              AS after_pause
  FROM {{decoded_records}}
  WHERE url <> ''
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY url ORDER BY sent_at) AS session_no
  FROM marked
)
SELECT url, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS n_messages,
       count(DISTINCT nullif(category, '')) AS n_categories
FROM numbered
GROUP BY url, session_no
