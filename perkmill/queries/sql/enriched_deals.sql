-- The enriched table after a first run, without its processing time.
SELECT * EXCLUDE (city, brand_key, used_title, place_query, lookup_id, outcome)
FROM placed_deals WHERE id > 0
