SELECT url, brand_key, brand_id, (len(string_split(folded, brand_key)) - 1)::INT AS n_mentions,
    strpos(folded, brand_key)::INT AS first_at
FROM (SELECT url, replace(lower(text), '臺', '台') AS folded FROM page_texts)
JOIN listed_brands ON contains(folded, brand_key)
