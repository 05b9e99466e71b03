SELECT batch_id, count(*) AS n_records,
       count(*) FILTER (corrupt) AS n_corrupt,
       count(*) FILTER (NOT survives) AS n_repeats,
       count(*) FILTER (survives AND NOT storable) AS n_rejected,
       count(*) FILTER (survives AND storable) AS n_stored
FROM (SELECT *, seq = min(seq) OVER (PARTITION BY batch_id, url) AS survives
      FROM {{decoded_records}})
GROUP BY batch_id
