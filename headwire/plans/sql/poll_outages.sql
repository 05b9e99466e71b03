WITH stretches AS (
  SELECT *, lead(fetched_at) OVER run AS next_at,
         row_number() OVER run
           - row_number() OVER (PARTITION BY run_id, failed ORDER BY fetched_at, response_id)
           AS stretch
  FROM {{read_responses}}
  WINDOW run AS (PARTITION BY run_id ORDER BY fetched_at, response_id)
)
SELECT run_id, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS n_failed, count(DISTINCT category) AS n_categories,
       last(next_at ORDER BY fetched_at, response_id) AS recovered_at
FROM stretches
WHERE failed
GROUP BY run_id, stretch
HAVING count(*) >= 2
