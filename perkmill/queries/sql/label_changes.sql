WITH given AS (
    SELECT brand_id, pass_no, list(label ORDER BY label_ord) AS held
    FROM label_restaurants JOIN label_vocabulary
        ON list_contains([cuisine_category, promo_type] || restaurant_category, label)
    GROUP BY ALL
), compared AS (
    SELECT *, lag(pass_no) OVER by_pass AS previous_pass_no, lag(held) OVER by_pass AS held_before
    FROM given WINDOW by_pass AS (PARTITION BY brand_id ORDER BY pass_no)
)
SELECT brand_id, pass_no, previous_pass_no,
    list_filter(held, lambda l: NOT list_contains(held_before, l)) AS labels_added,
    list_filter(held_before, lambda l: NOT list_contains(held, l)) AS labels_removed
FROM compared WHERE held_before IS NOT NULL AND held <> held_before
