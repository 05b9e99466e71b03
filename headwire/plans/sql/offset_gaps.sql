SELECT partition_no, lag(offset_no) OVER log + 1 AS first_missing, offset_no - 1 AS last_missing,
       offset_no - lag(offset_no) OVER log - 1 AS n_missing,
       lag(sent_at) OVER log AS before_sent_at, sent_at AS after_sent_at
FROM topic_records
WINDOW log AS (PARTITION BY partition_no ORDER BY offset_no, seq)
QUALIFY n_missing > 0
