SELECT DISTINCT d.id, d.brand, d.title, d.source_url, d.final_score, c.city_key,
    d.place_id, d.rating, d.lat, d.lng, b.brand_id,
    l.cuisine_category, l.restaurant_category, l.promo_type
FROM placed_deals d
LEFT JOIN cities c ON c.city_name = d.city
LEFT JOIN listed_brands b ON b.brand_key = d.brand_key
LEFT JOIN merge_current_labels l ON l.brand_id = b.brand_id
WHERE d.id > 0
