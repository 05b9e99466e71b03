WITH history AS {{key_history}}, earlier AS (
  SELECT * FROM history
  WHERE version IS NULL OR version <= 12
  QUALIFY age = min(age) OVER (PARTITION BY category, publishedat, new_id)
)
SELECT category, publishedat, new_id,
       if(e.age IS NULL, 'added', 'changed') AS change,
       CASE WHEN e.age IS NOT NULL THEN concat_ws(
         ',',
         CASE WHEN e.title IS DISTINCT FROM c.title THEN 'title' END,
         CASE WHEN e.description IS DISTINCT FROM c.description THEN 'description' END,
         CASE WHEN e.url IS DISTINCT FROM c.url THEN 'url' END,
         CASE WHEN e.source IS DISTINCT FROM c.source THEN 'source' END)
       END AS changed_columns,
       c.version
FROM history c LEFT JOIN earlier e USING (category, publishedat, new_id)
WHERE c.age = 1 AND changed_columns IS DISTINCT FROM ''
