SELECT place_id, list_sort(list(DISTINCT city)) AS city_names, count(DISTINCT id) AS n_deals,
    count(DISTINCT id) FILTER (outcome = 'wrong_city') AS n_rejected
FROM looked_up_deals WHERE place_id IS NOT NULL AND city <> ''
GROUP BY place_id HAVING count(DISTINCT city) > 1
