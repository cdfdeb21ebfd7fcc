WITH known AS (
    SELECT brand_key, brand_id
    FROM (SELECT DISTINCT brand_key FROM keyed_deals) FULL JOIN listed_brands USING (brand_key)
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY brand_key) AS n
    FROM (
        SELECT DISTINCT brand_key, brand_id, substr(brand_key, i, 2) AS gram
        FROM (SELECT *, unnest(range(1, length(brand_key))) AS i FROM known)
    )
)
SELECT d.brand_key AS deal_key, l.brand_key AS listed_key, l.brand_id,
    count(*) / (d.n + l.n - count(*)) AS similarity
FROM grams d JOIN grams l USING (gram)
WHERE d.brand_id IS NULL AND l.brand_id IS NOT NULL
GROUP BY d.brand_key, l.brand_key, l.brand_id, d.n, l.n HAVING similarity >= 0.5
