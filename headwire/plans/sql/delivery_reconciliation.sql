SELECT category, url, coalesce(f.n, 0) AS n_fetched, coalesce(t.n, 0) AS n_sent,
       coalesce(s.n, 0) AS n_stored,
       CASE WHEN f.n IS NULL AND t.n IS NULL THEN 'table_only'
            WHEN f.n IS NULL THEN 'not_fetched'
            WHEN t.n IS NULL THEN 'not_sent'
            WHEN s.n IS NULL THEN 'not_stored'
            ELSE 'delivered'
       END AS status
FROM (SELECT category, url, count(*) AS n FROM {{fetched_articles}} GROUP BY ALL) f
FULL JOIN (SELECT category, url, count(*) AS n FROM {{decoded_records}} GROUP BY ALL) t
  USING (category, url)
FULL JOIN (SELECT category, url, count(*) AS n FROM stored_articles GROUP BY ALL) s
  USING (category, url)
WHERE category IS NOT NULL AND url IS NOT NULL
