WITH monthly AS (
    SELECT place_id, date_trunc('month', make_timestamp(epoch_us(requested_at)))::DATE AS month_start,
        rating, user_ratings_total
    FROM place_candidates WHERE place_id IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY place_id, month_start
        ORDER BY requested_at DESC, lookup_id DESC, candidate_rank) = 1
)
SELECT *, round(rating - lag(rating) OVER by_month, 2) AS rating_change,
    user_ratings_total - lag(user_ratings_total) OVER by_month AS reviews_added
FROM monthly WINDOW by_month AS (PARTITION BY place_id ORDER BY month_start)
