WITH early AS (
    SELECT place_query, lookup_id FROM place_answers
    WHERE requested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY place_query ORDER BY requested_at DESC, lookup_id DESC) = 1
), former AS (
    SELECT * FROM place_candidates SEMI JOIN early USING (lookup_id) WHERE candidate_rank = 1
)
SELECT DISTINCT d.id,
    CASE WHEN o.formatted_address IS NULL THEN 'gained' WHEN d.formatted_address IS NULL THEN 'lost'
        WHEN o.place_id IS DISTINCT FROM d.place_id THEN 'replaced' ELSE 'updated' END AS change_kind,
    o.place_id AS old_place_id, o.rating AS old_rating,
    d.place_id, d.rating, d.user_ratings_total, d.formatted_address, d.lat, d.lng
FROM placed_deals d LEFT JOIN former o
    ON o.place_query = d.place_query AND o.formatted_address <> '' AND d.city_name <> ''
    AND contains(replace(o.formatted_address, '臺', '台'), d.city)
WHERE d.id > 0 AND (o.place_id, o.rating, o.user_ratings_total, o.formatted_address, o.lat, o.lng)
    IS DISTINCT FROM (d.place_id, d.rating, d.user_ratings_total, d.formatted_address, d.lat, d.lng)
