WITH windowed AS (
  SELECT source, storable,
         time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(unnest([0, 15, 30, 45]))
           AS window_start
  FROM {{decoded_records}}
  WHERE source IS NOT NULL
)
SELECT source, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_messages,
       count(*) FILTER (NOT storable) AS n_invalid
FROM windowed
GROUP BY source, window_start
