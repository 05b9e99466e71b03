SELECT seq, category, url, publishedat, title,
       if(EXISTS (FROM stored_articles s WHERE s.category = r.category AND s.url = r.url),
          'changed', 'new') AS status
FROM {{decoded_records}} r
WHERE storable AND url IS NOT NULL AND NOT EXISTS (
  FROM stored_articles s
  WHERE s.category = r.category AND s.url = r.url AND s.publishedat = r.publishedat
    AND s.title IS NOT DISTINCT FROM r.title AND s.description IS NOT DISTINCT FROM r.description)
