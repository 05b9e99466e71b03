SELECT * FROM {{flatten_articles}}
