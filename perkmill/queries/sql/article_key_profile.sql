WITH objects AS (
    SELECT file_name, 'article' AS key_level, doc FROM object_lines
    UNION ALL SELECT file_name, 'rule', unnest(json_extract(doc, '$.rules[*]')) FROM object_lines
), entries AS (
    SELECT file_name, key_level, unnest(json_keys(doc)) AS key_name,
        lower(unnest(json_type(doc, '$.*'))) AS kind
    FROM objects WHERE json_type(doc) = 'OBJECT'
)
SELECT key_level, key_name,
    CASE WHEN kind = 'varchar' THEN 'string'
        WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
    count(*) AS n_values, count(DISTINCT file_name) AS n_files,
    CASE key_level
        WHEN 'article' THEN key_name IN ('city_key', 'city_name', 'title', 'description',
            'source_url', 'fetched_at', 'hot_rank', 'hot_score', 'seo_score', 'final_score', 'rules')
        ELSE key_name IN ('brand', 'category', 'promo_type', 'need_member', 'only_birthday_month',
            'expire_date', 'rule_text') END AS is_declared
FROM entries GROUP BY ALL
