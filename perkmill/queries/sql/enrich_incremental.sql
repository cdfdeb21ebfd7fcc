WITH timed AS (
    SELECT *, loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS early FROM placed_deals WHERE id > 0
)
SELECT id, CASE WHEN early THEN 1 ELSE 2 END AS run_no, brand, city_name,
    place_id, rating, user_ratings_total, formatted_address, lat, lng
FROM timed WHERE early OR id > (SELECT coalesce(max(id), 0) FROM timed WHERE early)
