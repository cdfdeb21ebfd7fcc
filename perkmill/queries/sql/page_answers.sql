-- The earliest answered attempt at each result page.
SELECT *, coalesce(json_array_length(body, '$.items'), 0)::INT AS n_items
FROM (
    SELECT * FROM search_responses
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
    QUALIFY row_number() OVER (
        PARTITION BY run_id, city_key, query_ord, page_no ORDER BY attempt, response_id) = 1
)
