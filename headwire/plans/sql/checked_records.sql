-- Decoded records with the reason why the article table cannot hold them, if there is one.
SELECT *,
       CASE WHEN corrupt THEN 'corrupt'
            WHEN coalesce(category, '') = '' THEN 'no_category'
            WHEN published_raw IS NULL THEN 'no_time'
            WHEN publishedat IS NULL THEN 'bad_time'
       END AS reason
FROM {{decoded_records}}
