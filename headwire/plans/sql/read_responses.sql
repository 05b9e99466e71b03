-- Distinct responses with their outcome and their array of articles.
WITH objects AS (
  SELECT DISTINCT *,
         CASE WHEN error IS NULL AND json_valid(body) AND regexp_matches(body, '^\s*\{')
              THEN body END AS doc
  FROM api_responses
)
SELECT response_id, run_id, poll_id, request_no, category, country, fetched_at, error,
       doc IS NULL AS failed,
       json_extract(doc, '$.articles[*]') AS articles,
       coalesce(len(articles), 0) AS n_articles
FROM objects
