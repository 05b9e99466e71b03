WITH retried AS (
  SELECT *,
         CASE WHEN regexp_full_match(
                published_raw,
                '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d\d [A-Z][a-z][a-z] \d{4} \d\d:\d\d:\d\d GMT')
              THEN try_strptime(published_raw[6:25], '%d %b %Y %H:%M:%S')::TIMESTAMPTZ
         END AS from_mail,
         CASE WHEN regexp_full_match(published_raw, '\d{10}')
              THEN to_timestamp(published_raw::BIGINT)
         END AS from_epoch
  FROM {{checked_records}}
  WHERE reason = 'bad_time'
)
SELECT seq, category, url, published_raw,
       CASE WHEN from_mail IS NOT NULL THEN 'mail'
            WHEN from_epoch IS NOT NULL THEN 'epoch'
            ELSE 'unknown'
       END AS time_form,
       coalesce(from_mail, from_epoch) AS publishedat
FROM retried
