WITH offers AS (
    SELECT DISTINCT id, lower(rule_text) AS text FROM deals
), scores AS (
    SELECT id, group_key, count(DISTINCT lower(entry)) AS n
    FROM offers JOIN taxonomy_entries ON contains(text, lower(entry))
    WHERE kind = 'offer' AND group_key IS NOT NULL AND entry <> '' GROUP BY ALL
)
SELECT id, list_sort(list_distinct(list(group_key))) AS offer_keys,
    first(group_key ORDER BY n DESC, group_key) AS main_key
FROM offers LEFT JOIN scores USING (id) GROUP BY id
