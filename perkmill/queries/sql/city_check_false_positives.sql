WITH passed AS (
    SELECT DISTINCT id, regexp_replace(city, '[市縣]$', '') AS city, place_id, formatted_address,
        replace(formatted_address, '臺', '台') AS address
    FROM looked_up_deals WHERE outcome = 'matched'
), official AS (
    SELECT city_key, city_name || unnest(['市', '縣']) AS name FROM cities
)
SELECT id, city, place_id, formatted_address,
    (SELECT arg_min(city_key, strpos(address, name)) FROM official WHERE contains(address, name))
        AS address_city_key
FROM passed
WHERE city = '' OR NOT (contains(address, city || '市') OR contains(address, city || '縣'))
