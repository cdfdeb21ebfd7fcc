SELECT place_id,
    row_number() OVER (PARTITION BY place_id ORDER BY distance_m, neighbor_id)::INT AS neighbor_no,
    neighbor_id, distance_m
FROM place_distances WHERE distance_m <= 300 AND neighbor_id <> place_id QUALIFY neighbor_no <= 3
