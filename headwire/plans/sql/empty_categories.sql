SELECT category,
       category IN (SELECT category FROM poll_requests) AS polled,
       (SELECT count(*) FROM feed_views v WHERE v.category = c.category) AS n_views
FROM (SELECT category FROM poll_requests
      UNION SELECT category FROM feed_views
      EXCEPT SELECT category FROM stored_articles) c
WHERE category IS NOT NULL
