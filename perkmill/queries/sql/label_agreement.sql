WITH by_terms AS (
    SELECT brand_id, unnest([cuisine_category, promo_type] || restaurant_category) AS label, 1 AS t
    FROM label_restaurants_by_terms SEMI JOIN merge_current_labels USING (brand_id)
), votes AS (
    SELECT * FROM (SELECT *, 1 AS m FROM given_labels) FULL JOIN by_terms USING (brand_id, label)
)
SELECT label, dimension, count(m + t) AS n_both, count(m) - n_both AS n_model_only,
    count(t) - n_both AS n_terms_only, n_both / nullif(count(t), 0) AS term_precision,
    n_both / nullif(count(m), 0) AS term_recall
FROM label_vocabulary LEFT JOIN votes USING (label) GROUP BY label, dimension
