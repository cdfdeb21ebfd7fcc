WITH renumbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY hot_percent, run_id, city_key
        ORDER BY hot_percent * hot_score + (100 - hot_percent) * seo_score DESC, hot_rank) AS place
    FROM (SELECT *, unnest([0, 20, 40, 60, 80, 100]) AS hot_percent FROM rank_articles)
)
SELECT hot_percent, city_key, count(*) AS n_articles, count(*) FILTER (place <> hot_rank) AS n_moved,
    avg(abs(place - hot_rank)) AS mean_shift,
    count(*) FILTER (place = 1 AND hot_rank > 1) AS n_new_leaders
FROM renumbered GROUP BY ALL
