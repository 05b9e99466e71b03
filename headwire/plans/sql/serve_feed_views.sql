SELECT view_id,
       row_number() OVER (PARTITION BY view_id ORDER BY publishedat DESC, new_id DESC) AS pos,
       publishedat, url, (epoch_us(viewed_at) - epoch_us(publishedat)) // 60000000 AS age_minutes
FROM feed_views v
JOIN {{first_rows}} a ON a.category = v.category AND a.publishedat <= v.viewed_at
WHERE v.source IS NULL OR v.source = a.source
QUALIFY pos <= 20
