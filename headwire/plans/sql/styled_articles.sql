SELECT *, {{color_shade}} AS shade
FROM (SELECT a.category, publishedat, new_id, s.category IS NOT NULL AS styled,
             coalesce(s.color, '#95a5a6') AS color
      FROM stored_articles a
      LEFT JOIN category_styles s ON s.category = lower(a.category))
