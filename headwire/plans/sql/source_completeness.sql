SELECT source, count(*) AS n_rows, count(DISTINCT url) FILTER (url <> '') AS n_urls,
       count(*) - count(nullif(title, '')) AS n_no_title,
       count(*) - count(nullif(description, '')) AS n_no_description,
       count(*) - count(nullif(url, '')) AS n_no_url,
       count(*) FILTER (title <> '' AND description <> '' AND url <> '') / count(*)
         AS complete_share,
       coalesce(max(length(description)), 0) AS longest_description
FROM stored_articles
GROUP BY source
