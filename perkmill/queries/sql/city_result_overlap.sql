WITH given AS (
    SELECT city_key,
        coalesce(list(run_id || ' ' || source_url) FILTER (run_id IS NOT NULL), []) AS articles
    FROM cities LEFT JOIN rank_articles USING (city_key) GROUP BY city_key
)
SELECT a.city_key AS city_a, b.city_key AS city_b,
    len(list_intersect(a.articles, b.articles)) AS n_shared,
    len(list_distinct(a.articles || b.articles)) AS n_either,
    n_shared / nullif(n_either, 0) AS jaccard
FROM given a JOIN given b ON a.city_key < b.city_key
