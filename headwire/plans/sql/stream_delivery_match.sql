SELECT a.response_id, a.pos, a.category, a.url, count(r.seq) AS n_matches,
       min(r.sent_at) AS first_sent_at
FROM {{fetched_articles}} a
LEFT JOIN {{decoded_records}} r
  ON [a.title, a.description, a.url, a.published_raw, a.source, a.category]
     IS NOT DISTINCT FROM [r.title, r.description, r.url, r.published_raw, r.source, r.category]
 AND r.sent_at >= a.fetched_at AND r.sent_at <= a.fetched_at + INTERVAL 60 SECOND
GROUP BY ALL
