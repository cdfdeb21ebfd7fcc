-- Every deals row with its answer's first place, valid or not, and the outcome.
WITH newest AS (
    SELECT place_query, lookup_id FROM place_answers
    QUALIFY row_number() OVER (
        PARTITION BY place_query ORDER BY requested_at DESC, lookup_id DESC) = 1
)
SELECT d.*, n.lookup_id, p.place_id, p.rating, p.user_ratings_total, p.formatted_address, p.lat, p.lng,
    CASE WHEN d.place_query NOT IN (SELECT place_query FROM place_responses) THEN 'not_asked'
        WHEN n.lookup_id IS NULL THEN 'failed'
        WHEN p.lookup_id IS NULL THEN 'no_result'
        WHEN p.formatted_address <> '' AND d.city_name <> ''
            AND contains(replace(p.formatted_address, '臺', '台'), d.city) THEN 'matched'
        ELSE 'wrong_city' END AS outcome
FROM keyed_deals d LEFT JOIN newest n ON n.place_query = d.place_query
LEFT JOIN place_candidates p ON p.lookup_id = n.lookup_id AND p.candidate_rank = 1
