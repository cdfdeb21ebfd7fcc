WITH contenders AS (
    SELECT * FROM deal_catalog
    WHERE city_key IS NOT NULL AND cuisine_category IS NOT NULL AND place_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_key, cuisine_category, place_id
        ORDER BY final_score DESC NULLS LAST, rating DESC NULLS LAST, id) = 1
)
SELECT city_key, cuisine_category,
    row_number() OVER (
        PARTITION BY city_key, cuisine_category
        ORDER BY final_score DESC NULLS LAST, rating DESC NULLS LAST, id)::INT AS standing,
    id, brand_id, place_id, promo_type, final_score, rating
FROM contenders QUALIFY standing <= 5
