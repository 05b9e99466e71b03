SELECT category, (r.pos - 1) // 20 + 1 AS page_no, (r.pos - 1) % 20 + 1 AS pos,
       ceil(count(*) OVER (PARTITION BY category) / 20)::BIGINT AS n_pages,
       publishedat, new_id, url
FROM {{newest_rows}} r
