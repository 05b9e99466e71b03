WITH delays AS (
  SELECT category, floor((epoch_us(sent_at) - epoch_us(publishedat)) / 1000000)::BIGINT AS delay
  FROM {{decoded_records}}
  WHERE storable AND url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY category, url ORDER BY sent_at, seq) = 1
)
SELECT category, count(*) AS n_articles, count(*) FILTER (delay < 0) AS n_future,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(delay ORDER BY delay)[(count(*) * 90 + 99) // 100] AS p90_seconds,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_seconds,
       max(delay) AS max_seconds
FROM delays
GROUP BY category
