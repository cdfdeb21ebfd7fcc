SELECT run_id, url,
    CASE WHEN main_keyword <> '' THEN 10 * contains(lower(url), lower(main_keyword))::INT
        + 20 * contains(lower(title), lower(main_keyword))::INT ELSE 0 END AS main_points,
    coalesce(len(list_filter(sub_keywords, lambda k: contains(lower(title), lower(k)))), 0)::INT
        AS sub_hits,
    round(least(s.seo_score + main_points + least(3.3 * sub_hits, 10), 100), 2) AS seo_score
FROM (SELECT DISTINCT run_id, url FROM search_hits)
JOIN crawl_runs USING (run_id) JOIN page_texts USING (url) JOIN fetch_scores s USING (fetch_id)
