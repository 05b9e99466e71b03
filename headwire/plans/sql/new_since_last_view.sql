WITH visits AS (
  SELECT *, lag(viewed_at) OVER (PARTITION BY session_id, category, source
                                 ORDER BY viewed_at, view_id) AS previous_at
  FROM feed_views
  WHERE session_id IS NOT NULL AND category IS NOT NULL
), news AS (
  SELECT view_id, count(*) AS n
  FROM visits v
  JOIN {{first_rows}} a ON a.category = v.category AND a.publishedat <= v.viewed_at
  WHERE (v.source IS NULL OR v.source = a.source)
    AND (previous_at IS NULL OR a.publishedat > previous_at)
  GROUP BY view_id
)
SELECT view_id, previous_at, coalesce(n, 0) AS n_new FROM visits LEFT JOIN news USING (view_id)
