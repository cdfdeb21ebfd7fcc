-- The distance between any two places, or a place and itself, under 0.003 degrees of latitude apart.
SELECT a.place_id, b.place_id AS neighbor_id,
    2 * 6371000 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))
        AS distance_m
FROM merge_place_directory a JOIN merge_place_directory b
    ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
