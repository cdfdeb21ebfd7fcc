-- Every crawl run with every city.
SELECT run_id, started_at, unnest((SELECT list(c) FROM cities c), recursive := true)
FROM crawl_runs
