WITH answers AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.items[*]') END AS items
    FROM search_responses WHERE http_status = 200
)
SELECT response_id, generate_subscripts(items, 1)::INT AS position, run_id, city_key, query_ord,
    page_no, coalesce(unnest(items) ->> 'link', '') AS url
FROM answers
