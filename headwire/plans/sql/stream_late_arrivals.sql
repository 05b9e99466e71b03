WITH records AS {{decoded_records}}, bars AS (
  SELECT batch_id,
         max(max(publishedat)) OVER (ORDER BY batch_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS newest_before
  FROM records
  GROUP BY batch_id
)
SELECT batch_id, count(publishedat) AS n_timed, newest_before,
       count(*) FILTER (publishedat < newest_before - INTERVAL 24 HOUR) AS n_late,
       min(publishedat) FILTER (publishedat < newest_before - INTERVAL 24 HOUR) AS oldest_late
FROM records JOIN bars USING (batch_id)
GROUP BY batch_id, newest_before
