SELECT if(publishedat < TIMESTAMPTZ '2024-03-10 00:00:00+00', 'archive', 'live') AS tier, category,
       date_trunc('month', publishedat)::DATE AS publish_month,
       count(*) AS n_rows, count(DISTINCT url) AS n_urls,
       min(publishedat) AS first_published, max(publishedat) AS last_published
FROM stored_articles
GROUP BY ALL
