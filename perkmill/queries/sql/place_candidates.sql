SELECT lookup_id, position::INT AS candidate_rank, place_query, requested_at,
    place ->> 'id' AS place_id, (place ->> 'rating')::DOUBLE AS rating,
    (place ->> 'userRatingCount')::BIGINT AS user_ratings_total,
    place ->> 'formattedAddress' AS formatted_address,
    (place ->> '$.location.latitude')::DOUBLE AS lat,
    (place ->> '$.location.longitude')::DOUBLE AS lng
FROM (
    SELECT *, unnest(places) AS place, generate_subscripts(places, 1) AS position
    FROM (SELECT *, json_extract(doc, '$.places[*]') AS places FROM place_answers)
)
