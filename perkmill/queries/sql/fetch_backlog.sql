WITH wanted AS (
    SELECT url, count(*) AS n_candidacies, min(candidate_no) AS best_candidate_no
    FROM city_candidates GROUP BY url
), tried AS (
    SELECT url, count(DISTINCT fetch_id) AS n, max(fetched_at) AS last_tried_at
    FROM page_fetches GROUP BY url
), newest AS (
    SELECT url, fetch_id, http_status FROM page_fetches WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT url,
    CASE WHEN n IS NULL THEN 'never_fetched' WHEN fetch_id IS NULL THEN 'fetch_failed'
        ELSE 'error_page' END AS reason,
    n_candidacies, best_candidate_no, coalesce(n, 0) AS n_fetches, last_tried_at
FROM wanted LEFT JOIN tried USING (url) LEFT JOIN newest USING (url)
WHERE http_status IS DISTINCT FROM 200
