WITH listed AS (
    SELECT city_key, unnest((SELECT list(query_ord) FROM search_templates)) AS query_ord FROM cities
), cost AS (
    SELECT c.city_key, o.query_ord, count(*) AS n
    FROM cities c JOIN search_page_outcomes o ON coalesce(o.city_key, c.city_key) = c.city_key
    WHERE is_read GROUP BY ALL
), gain AS (
    SELECT c.city_key, c.query_ord, count(*) AS candidates, count(a.hot_rank) AS ranked
    FROM city_candidates c LEFT JOIN rank_articles a
        ON a.run_id = c.run_id AND a.city_key = c.city_key AND a.source_url = c.url
    GROUP BY ALL
)
SELECT city_key, query_ord, coalesce(n, 0) AS n_pages, coalesce(candidates, 0) AS n_candidates,
    coalesce(ranked, 0) AS n_ranked, n_ranked / n AS ranked_per_page
FROM listed LEFT JOIN cost USING (city_key, query_ord) LEFT JOIN gain USING (city_key, query_ord)
