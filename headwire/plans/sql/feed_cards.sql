WITH shown AS (SELECT *, TIMESTAMPTZ '2024-03-17 12:00:00+00' AS as_of FROM stored_articles)
SELECT category, publishedat, new_id, label, title, summary, source, url, time_ago, color, shade
FROM {{shown_cards}}
