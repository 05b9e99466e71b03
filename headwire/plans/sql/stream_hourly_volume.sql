SELECT category, date_trunc('hour', publishedat) AS hour_start, count(*) AS n_messages,
       count(DISTINCT url) AS n_urls, max(sent_at) AS last_sent_at
FROM {{decoded_records}}
WHERE storable
GROUP BY ALL
