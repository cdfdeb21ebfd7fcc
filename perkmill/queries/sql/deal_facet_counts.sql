WITH filtered AS (
    SELECT * REPLACE (
        CASE WHEN subset & 1 > 0 THEN coalesce(city_key, 'unknown') ELSE 'all' END AS city_key,
        CASE WHEN subset & 2 > 0 THEN coalesce(cuisine_category, 'unknown') ELSE 'all' END
            AS cuisine_category,
        CASE WHEN subset & 4 > 0 THEN coalesce(promo_type, 'unknown') ELSE 'all' END AS promo_type)
    FROM (SELECT *, unnest(range(8)) AS subset FROM deal_catalog)
)
SELECT city_key, cuisine_category, promo_type, count(*) AS n_deals,
    count(DISTINCT brand_id) AS n_brands, count(DISTINCT place_id) AS n_places,
    avg(rating) AS mean_rating, avg(final_score) AS mean_final_score
FROM filtered GROUP BY ALL
