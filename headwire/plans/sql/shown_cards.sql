-- The rows of the caller's relation "shown" as cards, aged at its column as_of.
SELECT *,
       upper(category) AS label,
       coalesce(nullif(description, ''), 'No description available') AS summary,
       floor(minutes / 60)::BIGINT || 'h ' || (minutes % 60 + 60) % 60 || 'm ago' AS time_ago,
       {{color_shade}} AS shade
FROM (
  SELECT *,
         floor((epoch_us(as_of) - epoch_us(publishedat)) / 60000000)::BIGINT AS minutes,
         CASE lower(category)
           WHEN 'health' THEN '#1abc9c'
           WHEN 'sports' THEN '#e74c3c'
           WHEN 'politics' THEN '#3498db'
           WHEN 'tech' THEN '#9b59b6'
           WHEN 'entertainment' THEN '#f39c12'
           WHEN 'business' THEN '#2ecc71'
           WHEN 'science' THEN '#e67e22'
           WHEN 'world' THEN '#34495e'
           WHEN 'finance' THEN '#16a085'
           WHEN 'education' THEN '#8e44ad'
           ELSE '#95a5a6'
         END AS color
  FROM shown
)
