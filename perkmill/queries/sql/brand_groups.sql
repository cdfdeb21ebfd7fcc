WITH RECURSIVE visits AS (
    SELECT DISTINCT id, brand_key, place_id FROM placed_deals WHERE id > 0 AND brand_key IS NOT NULL
), stops AS (
    SELECT DISTINCT brand_key, place_id FROM visits
), reached (brand_key, other) AS (
    SELECT brand_key, brand_key FROM stops
    UNION
    SELECT r.brand_key, b.brand_key
    FROM reached r JOIN stops a ON a.brand_key = r.other JOIN stops b ON b.place_id = a.place_id
), sizes AS (
    SELECT brand_key, count(*) AS n_deals FROM visits GROUP BY ALL
)
SELECT r.brand_key, first(r.other ORDER BY o.n_deals DESC, r.other) AS group_key,
    count(*) AS group_size, s.n_deals
FROM reached r JOIN sizes s ON s.brand_key = r.brand_key JOIN sizes o ON o.brand_key = r.other
GROUP BY r.brand_key, s.n_deals
