-- Every distinct answer of the model with its fields and the verdict on it.
WITH parsed AS (
    SELECT DISTINCT reply_id, brand_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM model_replies WHERE error_text IS NULL
), fields AS (
    SELECT *, doc ->> 'cuisine_category' AS cuisine_category,
        doc ->> '$.restaurant_category[*]' AS restaurant_category,
        doc ->> 'promo_type' AS promo_type, doc ->> 'description' AS description,
        list_transform(['cuisine_category', 'restaurant_category', 'promo_type', 'description'],
            lambda name: coalesce(json_type(doc, '$.' || name), 'NULL')) AS kinds,
        (SELECT list(dimension || ' ' || label) FROM label_vocabulary) AS known
    FROM parsed
)
SELECT reply_id, brand_id, cuisine_category, restaurant_category, promo_type, description,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN list_contains(kinds, 'NULL') THEN 'missing_field'
        WHEN kinds <> ['VARCHAR', 'ARRAY', 'VARCHAR', 'VARCHAR'] THEN 'wrong_type'
        WHEN NOT list_contains(known, 'cuisine ' || cuisine_category) THEN 'bad_cuisine'
        WHEN NOT list_has_all(
            known, list_transform(restaurant_category, lambda f: concat('format ', f)))
            THEN 'bad_format'
        WHEN NOT list_contains(known, 'promo ' || promo_type) THEN 'bad_promo'
        ELSE 'accepted' END AS verdict
FROM fields
