SELECT city, used_title, count(*) AS n_deals,
    count(*) FILTER (outcome = 'matched') AS n_matched,
    count(*) FILTER (outcome = 'wrong_city') AS n_wrong_city,
    count(*) FILTER (outcome = 'no_result') AS n_no_result,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    count(*) FILTER (outcome = 'not_asked') AS n_not_asked,
    n_matched / n_deals AS match_rate
FROM (SELECT DISTINCT id, city, used_title, outcome FROM looked_up_deals) GROUP BY city, used_title
