WITH entries AS (
  SELECT seq, sent_at::DATE AS sent_date, entry.key AS json_key,
         CASE WHEN entry.type = 'VARCHAR' THEN 'string'
              WHEN entry.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(entry.type)
              ELSE 'number'
         END AS json_type
  FROM {{record_objects}}, json_each(doc) entry
  QUALIFY row_number() OVER (PARTITION BY seq, entry.key ORDER BY entry.id DESC) = 1
)
SELECT sent_date, json_key, json_type, count(*) AS n_records, min(seq) AS first_seq,
       json_key IN ('title', 'description', 'url', 'publishedAt', 'source', 'category')
         AND json_type IN ('string', 'null') AS expected
FROM entries
GROUP BY sent_date, json_key, json_type
