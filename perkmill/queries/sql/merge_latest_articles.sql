SELECT city_key, source_url, title, fetched_at, hot_rank, final_score, len(rules)::INT AS n_rules,
    file_name, line_no, min(fetched_at) OVER (PARTITION BY city_key, source_url) AS first_fetched_at
FROM conformed_articles WHERE city_key IS NOT NULL AND source_url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_key, source_url
    ORDER BY fetched_at DESC NULLS LAST, file_name DESC, line_no DESC) = 1
