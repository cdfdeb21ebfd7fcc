WITH first_seen AS (
    SELECT * FROM city_hits WHERE contains(url, 'blognest.example')
    QUALIFY row_number() OVER (
        PARTITION BY run_id, city_key, url ORDER BY is_fallback, query_ord, hit_no) = 1
)
SELECT run_id, city_key,
    row_number() OVER (
        PARTITION BY run_id, city_key ORDER BY is_fallback, query_ord, hit_no)::INT AS candidate_no,
    url, query_ord, is_fallback
FROM first_seen QUALIFY candidate_no <= 3 * quota
