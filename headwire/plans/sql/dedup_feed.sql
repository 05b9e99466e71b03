SELECT category, publishedat, title, description, source, url FROM {{first_rows}}
