WITH hours AS (
  SELECT category, date_trunc('hour', since) AS hour_start, count(*) AS n_articles
  FROM (SELECT category, min(publishedat) AS since
        FROM stored_articles
        WHERE url IS NOT NULL
        GROUP BY category, url)
  GROUP BY ALL
), compared AS (
  SELECT h.*, coalesce(sum(b.n_articles), 0)::BIGINT AS n_before
  FROM hours h
  LEFT JOIN hours b ON b.category = h.category AND b.hour_start < h.hour_start
                   AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT *, n_before / 24 AS baseline FROM compared WHERE n_articles >= 5 AND 8 * n_articles > n_before
