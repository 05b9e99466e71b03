SELECT fetched_at::DATE AS fetch_date, country, category,
       count(*) AS n_requests,
       count(error) AS n_errors,
       count(*) FILTER (failed AND error IS NULL) AS n_unreadable,
       count(*) FILTER (NOT failed AND r.n_articles = 0) AS n_empty,
       count(*) FILTER (r.n_articles > 0) AS n_ok,
       sum(r.n_articles)::BIGINT AS n_articles,
       avg(failed::INT) AS failure_rate
FROM {{read_responses}} r
GROUP BY ALL
