SELECT place_id, rating, user_ratings_total, formatted_address, lat, lng,
    min(requested_at) OVER (PARTITION BY place_id) AS first_seen_at, requested_at AS last_seen_at
FROM place_candidates WHERE place_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY place_id ORDER BY requested_at DESC, lookup_id DESC, candidate_rank) = 1
