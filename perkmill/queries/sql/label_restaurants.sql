SELECT brand_id, pass_no, cuisine_category, restaurant_category, promo_type, description
FROM model_call_outcomes JOIN judged_answers USING (brand_id, reply_id)
WHERE verdict = 'accepted' AND brand_id IN (SELECT brand_id FROM restaurants)
