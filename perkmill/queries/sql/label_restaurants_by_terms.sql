WITH scores AS (
    SELECT brand_id, label, dimension, label_ord, count(DISTINCT term) AS score
    FROM restaurants JOIN (SELECT *, lower(unnest(terms)) AS term FROM label_vocabulary)
        ON contains(lower(brand), term) OR contains(lower(title), term)
        OR contains(lower(description), term)
    GROUP BY ALL
), chosen AS (
    SELECT brand_id,
        first(label ORDER BY score DESC, label_ord) FILTER (dimension = 'cuisine') AS cuisine,
        list(label ORDER BY label_ord) FILTER (dimension = 'format') AS formats,
        first(label ORDER BY score DESC, label_ord) FILTER (dimension = 'promo') AS promo
    FROM scores GROUP BY ALL
)
SELECT brand_id, coalesce(cuisine, '不限制') AS cuisine_category,
    coalesce(formats, []) AS restaurant_category, coalesce(promo, hint.label) AS promo_type,
    c.description, coalesce(promo, hint.label) IS NOT NULL AS accepted
FROM restaurants r JOIN clean_descriptions c USING (brand_id) LEFT JOIN chosen USING (brand_id)
LEFT JOIN label_vocabulary hint ON hint.label = r.promo_type AND hint.dimension = 'promo'
