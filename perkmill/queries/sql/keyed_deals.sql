-- Every deals row with its normalised city, brand key and lookup text.
SELECT *,
    replace(regexp_replace(coalesce(city_name, ''), :outer_space, '', 'g'), '臺', '台') AS city,
    nullif(nullif(replace(lower(regexp_replace(brand, :outer_space, '', 'g')), '臺', '台'), ''),
        'null') AS brand_key,
    lower(coalesce(brand, '')) IN ('', 'null') AS used_title,
    regexp_replace(concat(CASE WHEN used_title THEN title[1:10] ELSE brand END, ' ', city_name),
        :outer_space, '', 'g') AS place_query
FROM deals
