SELECT city_key,
    row_number() OVER (PARTITION BY city_key ORDER BY cents DESC, source_url)::INT AS standing,
    source_url, cents / 100 AS total_score, n_runs, best_rank, last_ranked_at
FROM (
    SELECT city_key, source_url, sum(round(final_score * 100)) AS cents, count(*) AS n_runs,
        min(hot_rank) AS best_rank, max(fetched_at) AS last_ranked_at
    FROM rank_articles GROUP BY ALL
)
QUALIFY standing <= 10
