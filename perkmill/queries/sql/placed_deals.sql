-- Every deals row with the six place columns, which are null without a valid place.
SELECT * EXCLUDE (place_id, rating, user_ratings_total, formatted_address, lat, lng),
    CASE WHEN outcome = 'matched'
        THEN COLUMNS('^(place_id|rating|user_ratings_total|formatted_address|lat|lng)$') END AS '\1'
FROM looked_up_deals
