SELECT category, url, count(DISTINCT (publishedat, new_id)) AS n_keys,
       min(publishedat) AS first_published
FROM {{key_history}}
WHERE url IS NOT NULL
GROUP BY category, url
HAVING min(age) > 1
