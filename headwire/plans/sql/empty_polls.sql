SELECT poll_id, country, category,
       CASE WHEN count(response_id) = 0 THEN 'missing'
            WHEN bool_and(failed) THEN 'failed'
            ELSE 'empty'
       END AS reason
FROM (SELECT DISTINCT poll_id, country FROM api_responses)
JOIN (SELECT DISTINCT country, category FROM poll_requests) USING (country)
LEFT JOIN {{read_responses}} USING (poll_id, country, category)
GROUP BY poll_id, country, category
HAVING count(*) FILTER (n_articles > 0) = 0
