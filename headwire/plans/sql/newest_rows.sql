-- The newest stored row per category and URL, numbered from the category's newest.
SELECT *, row_number() OVER (PARTITION BY category ORDER BY publishedat DESC, new_id DESC) AS pos
FROM (SELECT * FROM stored_articles
      QUALIFY row_number() OVER (PARTITION BY category, url
                                 ORDER BY publishedat DESC, new_id DESC) = 1)
