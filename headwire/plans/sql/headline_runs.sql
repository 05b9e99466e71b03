-- The publishers of each headline, numbered in the order in which they first ran it.
SELECT headline, source, min(publishedat) AS since,
       row_number() OVER (PARTITION BY headline ORDER BY min(publishedat), source) AS place,
       count(*) OVER (PARTITION BY headline) AS n_sources
FROM (SELECT *, array_to_string({{title_words}}, ' ') AS headline FROM stored_articles)
WHERE headline <> '' AND source <> ''
GROUP BY headline, source
