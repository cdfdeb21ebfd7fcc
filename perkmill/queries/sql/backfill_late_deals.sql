SELECT DISTINCT id, CASE WHEN id > 0 THEN 'late' ELSE 'id_not_positive' END AS reason, loaded_at,
    place_id, rating, user_ratings_total, formatted_address, lat, lng
FROM placed_deals ANTI JOIN enrich_incremental USING (id)
