-- The hits that serve each run and city: its own and the city-less ones.
SELECT c.run_id, c.city_key, c.quota, h.city_key IS NULL AS is_fallback, h.query_ord, h.hit_no, h.url
FROM run_cities c JOIN search_hits h
    ON h.run_id = c.run_id AND coalesce(h.city_key, c.city_key) = c.city_key
