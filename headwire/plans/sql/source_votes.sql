-- How often each publisher ran a headline that another had first.
WITH runs AS {{headline_runs}}
SELECT b.source AS src, a.source AS dst, count(*) AS weight
FROM runs a JOIN runs b USING (headline)
WHERE a.place = 1 AND b.place > 1
GROUP BY ALL
