SELECT file_name, line_no, problem, expected_hot_score, expected_final_score
FROM (
    SELECT *, (41 - hot_rank)::DOUBLE AS expected_hot_score,
        0.6 * hot_score + 0.4 * seo_score AS expected_final_score,
        CASE WHEN hot_rank + hot_score + seo_score + final_score IS NULL THEN 'missing_value'
            WHEN abs(hot_score - expected_hot_score) > 0.005 THEN 'hot_score'
            WHEN abs(final_score - expected_final_score) > 0.005 THEN 'final_score' END AS problem
    FROM conformed_articles
)
WHERE problem IS NOT NULL
