SELECT city_name, count(DISTINCT id) AS n_deals, city FROM keyed_deals GROUP BY ALL
