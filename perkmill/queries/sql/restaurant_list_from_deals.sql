WITH spellings AS (
    SELECT brand_key, brand, count(DISTINCT id) AS n
    FROM keyed_deals WHERE brand_key IS NOT NULL GROUP BY ALL
), usual AS (
    SELECT brand_key, first(brand ORDER BY n DESC, brand) AS brand, sum(n)::BIGINT AS n_deals
    FROM spellings GROUP BY ALL
), newest AS (
    SELECT brand_key, title, rule_text, promo_type FROM keyed_deals
    QUALIFY row_number() OVER (PARTITION BY brand_key ORDER BY id DESC) = 1
)
SELECT brand_key,
    coalesce(l.brand_id, (
            SELECT coalesce(max(brand_id), 7_999_999_999_999_999) FROM restaurants
            WHERE brand_id // 1_000_000_000_000_000 = 8)
        + row_number() OVER (PARTITION BY l.brand_id ORDER BY brand_key)) AS brand_id,
    l.brand_id AS listed_id, brand, title, rule_text AS description, promo_type, n_deals
FROM usual JOIN newest USING (brand_key) LEFT JOIN listed_brands l USING (brand_key)
