WITH found AS (
    SELECT run_id, city_key, count(*) AS hits,
        count(*) FILTER (contains(url, 'blognest.example')) AS on_domain,
        count(DISTINCT url) FILTER (contains(url, 'blognest.example')) AS different
    FROM city_hits GROUP BY ALL
), chosen AS (
    SELECT run_id, city_key, count(*) AS candidates, count(fetch_id) AS fetched,
        count(*) FILTER (contains(title, '2025')) AS title_ok
    FROM city_candidates LEFT JOIN page_texts USING (url) GROUP BY ALL
)
SELECT run_id, city_key, coalesce(hits, 0) AS n_hits, coalesce(on_domain, 0) AS n_on_domain,
    coalesce(different, 0) AS n_distinct, coalesce(candidates, 0) AS n_candidates,
    coalesce(fetched, 0) AS n_fetched, coalesce(title_ok, 0) AS n_title_ok,
    least(n_title_ok, quota) AS n_kept, quota - n_kept AS shortfall
FROM run_cities LEFT JOIN found USING (run_id, city_key) LEFT JOIN chosen USING (run_id, city_key)
