WITH known AS (
    SELECT run_id, city_key, quota, candidate_no, url, fetch_id, title
    FROM city_candidates JOIN run_cities USING (run_id, city_key) JOIN fetch_texts USING (url)
    WHERE fetched_at <= started_at
    QUALIFY row_number() OVER (
        PARTITION BY run_id, city_key, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, city_key ORDER BY candidate_no) AS hot_rank
    FROM known WHERE contains(title, '2025')
)
SELECT run_id, city_key, hot_rank, url AS source_url, fetch_id, title, seo_score,
    round(0.6 * (41 - hot_rank) + 0.4 * seo_score, 2) AS final_score
FROM ranked JOIN fetch_scores USING (fetch_id) WHERE hot_rank <= quota
