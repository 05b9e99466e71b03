WITH parsed AS (
  SELECT url, publishedat,
         unnest(regexp_extract(url, '://([^/?#]*)([^?#]*)\??([^#]*)', ['host', 'path', 'query']))
  FROM stored_articles
  WHERE regexp_matches(url, '(?i)^https?://')
), cleaned AS (
  SELECT *, [p FOR p IN string_split(query, '&') IF p <> '' AND NOT starts_with(p, 'utm_')] AS pieces
  FROM parsed
)
SELECT 'https://' || lower(host) || rtrim(path, '/')
         || if(len(pieces) > 0, '?' || array_to_string(pieces, '&'), '') AS canonical_url,
       count(DISTINCT url) AS n_spellings, count(*) AS n_rows,
       first(url ORDER BY publishedat, url) AS first_url
FROM cleaned
GROUP BY canonical_url
HAVING n_spellings >= 2
