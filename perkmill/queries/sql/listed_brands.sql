-- Each brand key of the restaurant list with its lowest id.
SELECT replace(lower(regexp_replace(brand, :outer_space, '', 'g')), '臺', '台') AS brand_key,
    min(brand_id) AS brand_id
FROM restaurants WHERE brand_key NOT IN ('', 'null') GROUP BY ALL
