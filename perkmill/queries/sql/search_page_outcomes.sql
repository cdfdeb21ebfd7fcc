WITH logged AS (
    SELECT run_id, city_key, query_ord, page_no, count(DISTINCT response_id) AS n_attempts
    FROM search_responses GROUP BY ALL
), settled AS (
    SELECT l.*, a.response_id, coalesce(a.n_items, 0) AS n_items,
        CASE WHEN a.response_id IS NULL THEN 'failed' WHEN a.n_items = 0 THEN 'empty'
            ELSE 'items' END AS outcome
    FROM logged l LEFT JOIN page_answers a
        ON a.run_id = l.run_id AND a.city_key IS NOT DISTINCT FROM l.city_key
        AND a.query_ord = l.query_ord AND a.page_no = l.page_no
)
SELECT *, page_no BETWEEN 1 AND 3 AND page_no = sum((page_no >= 1 AND outcome = 'items')::INT)
    OVER (PARTITION BY run_id, city_key, query_ord ORDER BY page_no) AS is_read
FROM settled
