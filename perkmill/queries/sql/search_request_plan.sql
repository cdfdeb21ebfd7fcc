WITH searches AS (
    SELECT *, unnest((SELECT list(t) FROM search_templates t), recursive := true) FROM run_cities
), requests AS (
    SELECT *, unnest([1, 2, 3]) AS page_no FROM searches
)
SELECT run_id, city_key, query_ord, page_no, replace(template, '{city}', city_name) AS query_text,
    page_no * 10 - 9 AS start_index, is_fallback, quota, 3 * quota AS candidate_cap
FROM requests
