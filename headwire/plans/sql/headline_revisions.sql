WITH marked AS (
  SELECT *, [title, description] IS DISTINCT FROM
            lag([title, description]) OVER (PARTITION BY url ORDER BY sent_at, seq) AS edited
  FROM {{decoded_records}}
  WHERE url <> ''
), numbered AS (
  SELECT *, count(*) FILTER (edited) OVER (PARTITION BY url ORDER BY sent_at, seq) AS revision_no
  FROM marked
)
SELECT url, revision_no, title, description, min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER (PARTITION BY url ORDER BY revision_no) AS valid_to,
       count(*) AS n_messages
FROM numbered
GROUP BY url, revision_no, title, description
