WITH pauses AS (
  SELECT category, sent_at AS silent_from,
         lead(sent_at) OVER (PARTITION BY category ORDER BY sent_at) AS resumed_at
  FROM (SELECT DISTINCT category, sent_at FROM {{decoded_records}} WHERE category <> '')
), measured AS (
  SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(sent_at) FROM topic_records)))
              - epoch_us(silent_from) AS micros
  FROM pauses
)
SELECT category, silent_from, resumed_at, micros // 1000000 AS silent_seconds
FROM measured
WHERE micros > 900000000
