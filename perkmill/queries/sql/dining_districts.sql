WITH RECURSIVE near AS (
    SELECT place_id, neighbor_id, count(*) OVER (PARTITION BY place_id) AS n_near
    FROM place_distances WHERE distance_m <= 200
), reached (place_id, core_id) AS (
    SELECT place_id, place_id FROM near WHERE n_near >= 5
    UNION
    SELECT n.neighbor_id, r.core_id
    FROM reached r JOIN near n ON n.place_id = r.place_id AND n.n_near >= 5
), districts AS (
    SELECT place_id, min(core_id) AS district_id FROM reached GROUP BY ALL
)
SELECT DISTINCT place_id, n_near,
    CASE WHEN n_near >= 5 THEN 'core' WHEN district_id IS NULL THEN 'noise' ELSE 'border' END AS role,
    district_id
FROM near LEFT JOIN districts USING (place_id)
