WITH named AS (
    SELECT url, list(city_key ORDER BY city_key) AS city_keys
    FROM page_texts JOIN cities ON contains(replace(text, '臺', '台'), city_name) GROUP BY url
)
SELECT run_id, city_key, hot_rank, source_url, coalesce(city_keys, []) AS named_cities,
    list_contains(named_cities, city_key) AS names_own_city
FROM (SELECT *, source_url AS url FROM rank_articles)
JOIN city_candidates USING (run_id, city_key, url) LEFT JOIN named USING (url)
WHERE is_fallback
