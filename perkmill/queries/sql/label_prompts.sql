SELECT brand_id, concat_ws(chr(10), '【待處理資料】',
    '- Brand: ' || coalesce(brand, 'None'),
    '- Title: ' || coalesce(title, 'None'),
    '- Original Description: ' || coalesce(description, 'None'),
    '- Original Promo Type Hint: ' || coalesce(promo_type, 'None')) AS prompt
FROM restaurants
