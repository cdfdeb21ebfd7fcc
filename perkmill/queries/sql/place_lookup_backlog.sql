WITH waiting AS (
    SELECT place_query, count(DISTINCT id) AS n_deals, min(loaded_at) AS waiting_since
    FROM looked_up_deals WHERE outcome IN ('not_asked', 'failed') GROUP BY ALL
)
SELECT place_query, n_deals, waiting_since, count(DISTINCT lookup_id) AS n_failed_calls,
    max(requested_at) AS last_tried_at
FROM waiting LEFT JOIN place_responses USING (place_query) GROUP BY ALL
