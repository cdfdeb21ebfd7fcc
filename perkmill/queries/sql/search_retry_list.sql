WITH expected AS (
    SELECT DISTINCT p.run_id, CASE WHEN NOT p.is_fallback THEN p.city_key END AS city_key,
        query_ord, p.page_no, p.start_index,
        CASE WHEN p.is_fallback THEN t.template ELSE p.query_text END AS query_text
    FROM search_request_plan p JOIN search_templates t USING (query_ord)
), first_gap AS (
    SELECT e.*, coalesce(o.outcome, 'missing') AS reason
    FROM expected e LEFT JOIN search_page_outcomes o
        ON o.run_id = e.run_id AND o.city_key IS NOT DISTINCT FROM e.city_key
        AND o.query_ord = e.query_ord AND o.page_no = e.page_no
    WHERE o.outcome IS DISTINCT FROM 'items'
    QUALIFY row_number() OVER (PARTITION BY e.run_id, e.city_key, e.query_ord ORDER BY e.page_no) = 1
)
SELECT run_id, city_key, query_ord, page_no, reason, query_text, start_index
FROM first_gap WHERE reason <> 'empty'
