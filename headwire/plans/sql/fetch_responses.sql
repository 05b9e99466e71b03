WITH answers AS (
  SELECT * FROM {{read_responses}}
  QUALIFY row_number() OVER (PARTITION BY poll_id, request_no ORDER BY response_id) = 1
)
SELECT p.poll_id, r.request_no, r.category, r.country,
       coalesce(a.failed, true) AS failed, coalesce(a.n_articles, 0) AS n_articles
FROM (SELECT DISTINCT poll_id, country FROM api_responses) p
JOIN poll_requests r ON r.country = p.country
LEFT JOIN answers a ON a.poll_id = p.poll_id AND a.request_no = r.request_no
