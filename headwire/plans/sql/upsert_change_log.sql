WITH history AS {{key_history}}
SELECT w.write_id, w.version,
       CASE WHEN cur.age IS NULL THEN 'rejected'
            WHEN prev.age IS NULL THEN 'insert'
            WHEN [prev.title, prev.description, prev.url, prev.source]
                 IS NOT DISTINCT FROM [cur.title, cur.description, cur.url, cur.source] THEN 'same'
            ELSE 'update'
       END AS effect,
       prev.title AS old_title, prev.url AS old_url
FROM (SELECT DISTINCT write_id, version FROM article_writes) w
LEFT JOIN history cur ON cur.write_id = w.write_id
LEFT JOIN history prev
  ON prev.category = cur.category AND prev.publishedat = cur.publishedat
 AND prev.new_id = cur.new_id AND prev.age = cur.age + 1
