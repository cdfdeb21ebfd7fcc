WITH listed AS (
    SELECT pass_no, outcome, verdict
    FROM model_call_outcomes LEFT JOIN judged_answers USING (brand_id, reply_id)
    WHERE brand_id IN (SELECT brand_id FROM restaurants)
), passes AS (
    SELECT DISTINCT pass_no, (SELECT count(*) FROM restaurants) AS n_restaurants FROM model_replies
)
SELECT pass_no, n_restaurants, count(*) FILTER (verdict = 'accepted') AS n_labelled,
    count(*) FILTER (verdict <> 'accepted') AS n_rejected,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    count(*) FILTER (outcome = 'pending') AS n_pending,
    n_restaurants - count(outcome) AS n_not_asked,
    100 * n_labelled / nullif(n_restaurants, 0) AS percent_labelled
FROM passes LEFT JOIN listed USING (pass_no) GROUP BY pass_no, n_restaurants
