WITH tags AS (
    SELECT entry AS label, list_sort(list_distinct(list(group_name))) AS holders
    FROM taxonomy_entries WHERE kind = 'tag' AND entry IS NOT NULL GROUP BY entry
)
SELECT label,
    CASE WHEN holders IS NULL THEN 'vocabulary_only' WHEN dimension IS NULL THEN 'file_only'
        ELSE 'both' END AS status,
    dimension, coalesce(holders, []) AS group_names
FROM tags FULL JOIN (SELECT * FROM label_vocabulary WHERE dimension <> 'promo') USING (label)
