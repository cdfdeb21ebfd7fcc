-- One row per restaurant and label that the model currently gives it.
SELECT DISTINCT brand_id, unnest([cuisine_category, promo_type] || restaurant_category) AS label
FROM merge_current_labels
