SELECT * FROM conformed_articles
