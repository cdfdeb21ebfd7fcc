WITH earliest AS (
    SELECT h.run_id, c.city_key, h.url, h.query_ord, h.hit_no, h.city_key IS NULL AS is_fallback
    FROM search_hits h JOIN cities c ON coalesce(h.city_key, c.city_key) = c.city_key
    WHERE contains(url, 'blognest.example')
    QUALIFY row_number() OVER (
        PARTITION BY run_id, c.city_key, url ORDER BY is_fallback, query_ord, hit_no) = 1
)
SELECT run_id, city_key,
    row_number() OVER (
        PARTITION BY run_id, city_key ORDER BY is_fallback, query_ord, hit_no)::INT AS position,
    url, query_ord, is_fallback
FROM earliest
