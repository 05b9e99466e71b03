WITH daily AS (
  SELECT category, publish_date, word, count(*) AS n_today
  FROM (SELECT category, publishedat::DATE AS publish_date, unnest({{title_keywords}}) AS word
        FROM {{first_rows}}
        WHERE url IS NOT NULL)
  GROUP BY ALL
), scored AS (
  SELECT *, n_today / (n_before + 1) AS score
  FROM (SELECT d.*, coalesce(sum(b.n_today), 0)::BIGINT AS n_before
        FROM daily d
        LEFT JOIN daily b ON b.category = d.category AND b.word = d.word
                         AND b.publish_date BETWEEN d.publish_date - 7 AND d.publish_date - 1
        WHERE d.n_today >= 2
        GROUP BY ALL)
)
SELECT category, publish_date,
       row_number() OVER (PARTITION BY category, publish_date
                          ORDER BY score DESC, n_today DESC, word) AS pos,
       word, n_today, n_before, score
FROM scored
QUALIFY pos <= 5
