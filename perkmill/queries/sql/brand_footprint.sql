WITH reach AS (
    SELECT brand_id, count(*) AS n_deals, count(DISTINCT source_url) AS n_posts,
        count(DISTINCT city_key) AS n_cities, count(DISTINCT place_id) AS n_places
    FROM deal_catalog WHERE brand_id IS NOT NULL GROUP BY ALL
), reviewed AS (
    SELECT brand_id, sum(user_ratings_total) AS reviews, sum(user_ratings_total * rating) AS stars
    FROM (SELECT DISTINCT brand_id, place_id FROM deal_catalog)
    JOIN merge_place_directory USING (place_id)
    WHERE rating IS NOT NULL GROUP BY ALL
)
SELECT reach.*, coalesce(reviews, 0)::BIGINT AS n_reviews,
    stars / nullif(reviews, 0) AS weighted_rating
FROM reach LEFT JOIN reviewed USING (brand_id)
