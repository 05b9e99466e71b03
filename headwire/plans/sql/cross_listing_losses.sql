WITH stored AS (SELECT * FROM {{batch_survivors}} WHERE storable), losses AS (
  SELECT DISTINCT r.batch_id, r.url, r.category AS lost_category, s.category AS kept_category,
         EXISTS (FROM stored e WHERE e.url = r.url AND e.category = r.category) AS ever_stored
  FROM {{decoded_records}} r
  JOIN stored s ON s.batch_id = r.batch_id AND s.url = r.url AND s.category <> r.category
  WHERE r.storable
)
SELECT lost_category, kept_category, count(*) AS n_losses, count(DISTINCT url) AS n_urls,
       count(DISTINCT url) FILTER (NOT ever_stored) AS n_never_stored
FROM losses
GROUP BY ALL
