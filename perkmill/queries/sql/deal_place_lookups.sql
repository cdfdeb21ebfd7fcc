SELECT DISTINCT id, place_query, used_title, lookup_id, outcome FROM looked_up_deals
