WITH reads AS (
  SELECT batch_id, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
         count(*) AS n_records, max(received_at) AS consumed_at,
         CAST(max(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1e6)) AS BIGINT)
           AS max_lag_seconds
  FROM topic_records
  LEFT JOIN (SELECT seq, min(received_at) AS received_at FROM topic_receipts GROUP BY seq)
    USING (seq)
  GROUP BY batch_id, partition_no
)
SELECT *, CASE WHEN consumed_at IS NOT NULL THEN (
         SELECT count(*) FROM topic_records t
         WHERE t.partition_no = r.partition_no AND t.batch_id > r.batch_id
           AND t.sent_at <= r.consumed_at
       ) END AS lag_records
FROM reads r
