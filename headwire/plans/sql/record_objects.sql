-- Topic records with their text in doc, where that is one complete JSON object.
SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
FROM (SELECT *, try(decode(value)) AS text FROM topic_records)
