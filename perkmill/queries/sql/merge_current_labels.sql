SELECT brand_id, pass_no, min(pass_no) OVER (PARTITION BY brand_id) AS first_pass_no,
    cuisine_category, restaurant_category, promo_type, description
FROM label_restaurants QUALIFY pass_no = max(pass_no) OVER (PARTITION BY brand_id)
