-- Each object line cut to the article schema.
SELECT file_name, line_no,
    CASE json_type(doc, 'city_key') WHEN 'VARCHAR' THEN doc ->> 'city_key' END AS city_key,
    CASE json_type(doc, 'city_name') WHEN 'VARCHAR' THEN doc ->> 'city_name' END AS city_name,
    CASE json_type(doc, 'title') WHEN 'VARCHAR' THEN doc ->> 'title' END AS title,
    CASE json_type(doc, 'description') WHEN 'VARCHAR' THEN doc ->> 'description' END AS description,
    CASE json_type(doc, 'source_url') WHEN 'VARCHAR' THEN doc ->> 'source_url' END AS source_url,
    CASE WHEN regexp_matches(doc ->> 'fetched_at', 'T.*(Z|[+-]\d\d:?\d\d)$')
        THEN try_cast(doc ->> 'fetched_at' AS TIMESTAMPTZ) END AS fetched_at,
    CASE WHEN regexp_full_match(doc ->> 'hot_rank', '-?\d+')
        THEN try_cast(doc ->> 'hot_rank' AS BIGINT) END AS hot_rank,
    try_cast(doc ->> 'hot_score' AS DOUBLE) AS hot_score,
    try_cast(doc ->> 'seo_score' AS DOUBLE) AS seo_score,
    try_cast(doc ->> 'final_score' AS DOUBLE) AS final_score,
    list_transform(
        list_filter(json_extract(doc, '$.rules[*]'), lambda r: json_type(r) = 'OBJECT'),
        lambda r: {
            brand: CASE json_type(r, 'brand') WHEN 'VARCHAR' THEN r ->> 'brand' END,
            category: CASE json_type(r, 'category') WHEN 'VARCHAR' THEN r ->> 'category' END,
            promo_type: CASE json_type(r, 'promo_type') WHEN 'VARCHAR' THEN r ->> 'promo_type' END,
            need_member: CASE json_type(r, 'need_member')
                WHEN 'BOOLEAN' THEN (r ->> 'need_member') = 'true' END,
            only_birthday_month: CASE json_type(r, 'only_birthday_month')
                WHEN 'BOOLEAN' THEN (r ->> 'only_birthday_month') = 'true' END,
            expire_date: CASE json_type(r, 'expire_date')
                WHEN 'VARCHAR' THEN r ->> 'expire_date' END,
            rule_text: CASE json_type(r, 'rule_text') WHEN 'VARCHAR' THEN r ->> 'rule_text' END
        }) AS rules
FROM object_lines
