-- The search hits, with the time at which their page was requested.
WITH items AS (
    SELECT a.*, unnest(range(a.n_items)) AS item_no
    FROM page_answers a JOIN search_page_outcomes o USING (response_id)
    WHERE o.is_read
)
SELECT run_id, city_key, query_ord,
    row_number() OVER (
        PARTITION BY run_id, city_key, query_ord ORDER BY page_no, item_no)::INT AS hit_no,
    page_no, coalesce(json_extract_string(body, '$.items[' || item_no || '].link'), '') AS url,
    requested_at
FROM items
