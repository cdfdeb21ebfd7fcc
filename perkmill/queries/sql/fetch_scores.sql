-- The SEO score of every download.
SELECT fetch_id,
    CASE WHEN length(url) < 60 THEN 10 ELSE 0 END AS url_points,
    CASE WHEN length(text) > 2500 THEN 30 WHEN length(text) > 1500 THEN 22
        WHEN length(text) > 800 THEN 15 ELSE 8 END AS length_points,
    CASE WHEN regexp_matches(url, '(blognest|inkloft|postpond|wordbarn)\.example') THEN 20
        ELSE 0 END AS domain_points,
    (url_points + length_points + domain_points)::DOUBLE AS seo_score
FROM fetch_texts
