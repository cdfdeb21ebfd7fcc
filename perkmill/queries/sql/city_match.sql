SELECT city_name, formatted_address, count(DISTINCT id) AS n_deals, outcome = 'matched' AS is_match
FROM looked_up_deals WHERE outcome IN ('matched', 'wrong_city') GROUP BY ALL
