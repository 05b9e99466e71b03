SELECT category, count(*) AS n_shown FROM {{first_page_feed}} GROUP BY category
