SELECT * REPLACE (row_number() OVER (PARTITION BY category ORDER BY page.pos DESC) AS pos)
FROM (SELECT * FROM {{first_page}} QUALIFY pos = min(pos) OVER (PARTITION BY category, url)) page
