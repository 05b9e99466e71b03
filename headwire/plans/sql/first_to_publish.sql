WITH runs AS {{headline_runs}}
SELECT headline, a.n_sources, a.source AS first_source, a.since AS first_published,
       b.source AS second_source, (epoch_us(b.since) - epoch_us(a.since)) // 1000000 AS lead_seconds
FROM runs a JOIN runs b USING (headline)
WHERE a.place = 1 AND b.place = 2
