SELECT DISTINCT category FROM stored_articles
