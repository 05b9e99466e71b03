WITH marked AS (
  SELECT *, page_no = max(page_no) OVER (PARTITION BY run_id, category) AS on_last_page,
         lag(page_no) OVER (PARTITION BY run_id, category, url ORDER BY page_no)
           IS DISTINCT FROM page_no - 1 AS enters
  FROM {{page_urls}}
), spells AS (
  SELECT *, sum(enters::INT) OVER (PARTITION BY run_id, category, url ORDER BY page_no) AS spell
  FROM marked
  WHERE url IS NOT NULL
)
SELECT run_id, category, url, arg_min(response_id, page_no) AS first_response_id,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS n_pages,
       min(pos) AS best_pos, bool_or(on_last_page) AS ongoing
FROM spells
GROUP BY run_id, category, url, spell
