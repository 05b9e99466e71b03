SELECT response_id, pos, if(n_bytes > 450, 'refused', 'sent') AS outcome, n_bytes,
       title, description, url, published_raw, source, category
FROM (SELECT *, strlen(json_object('title', title, 'description', description, 'url', url,
                                   'publishedAt', published_raw, 'source', source,
                                   'category', category)) AS n_bytes
      FROM {{fetched_articles}})
