WITH succession AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY started_at, run_id) AS previous_run_id FROM crawl_runs
), earlier AS (
    SELECT s.run_id, a.city_key, a.source_url, a.hot_rank AS previous_rank
    FROM succession s JOIN rank_articles a ON a.run_id = s.previous_run_id
)
SELECT run_id, city_key, source_url, previous_run_id, hot_rank, previous_rank,
    CASE WHEN previous_rank IS NULL THEN 'new' WHEN hot_rank IS NULL THEN 'dropped'
        WHEN hot_rank < previous_rank THEN 'up' WHEN hot_rank > previous_rank THEN 'down'
        ELSE 'same' END AS movement
FROM (SELECT * FROM rank_articles FULL JOIN earlier USING (run_id, city_key, source_url))
JOIN succession USING (run_id)
