SELECT run_id, city_key, city_name, NULL::VARCHAR AS brand, title, NULL::VARCHAR AS promo_type,
    text AS description, NULL::VARCHAR AS expire_date, 'blog_crawler' AS source, url AS source_url,
    started_at AS fetched_at, hot_rank, (41 - hot_rank)::DOUBLE AS hot_score, seo_score,
    round(0.6 * (41 - hot_rank) + 0.4 * seo_score, 2) AS final_score
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, city_key ORDER BY candidate_no) AS hot_rank
    FROM city_candidates JOIN run_cities USING (run_id, city_key)
    JOIN page_texts USING (url) JOIN fetch_scores USING (fetch_id)
    WHERE contains(title, '2025')
)
WHERE hot_rank <= quota
