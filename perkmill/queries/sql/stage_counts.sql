WITH counted (stage, n_in, n_out) AS (
    SELECT 'rank', count(*), (SELECT count(*) FROM rank_articles) FROM city_candidates
    UNION ALL SELECT 'load', count(*), (SELECT count(*) FROM object_lines) FROM article_lines
    UNION ALL SELECT 'enrich', count(*), count(*) FILTER (outcome = 'matched')
        FROM deal_place_lookups WHERE id > 0
    UNION ALL SELECT 'label', count(*), (SELECT count(*) FROM merge_current_labels) FROM restaurants
)
SELECT *, 100 * n_out / nullif(n_in, 0) AS percent_out FROM counted
