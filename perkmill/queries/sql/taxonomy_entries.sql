WITH parsed AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM taxonomy_files
), lists AS (
    SELECT file_name, 'tag' AS kind, json_extract(doc, '$.food_type_groups[*]') AS members FROM parsed
    UNION ALL SELECT file_name, 'offer', json_extract(doc, '$.offer_categories[*]') FROM parsed
), grouped AS (
    SELECT *, CASE kind WHEN 'tag' THEN g ->> '$.tags[*]' ELSE g ->> '$.examples[*]' END AS entries
    FROM (SELECT *, unnest(members) AS g, generate_subscripts(members, 1) AS group_no FROM lists)
)
SELECT file_name, kind, group_no::INT AS group_no, entry_no::INT AS entry_no,
    CASE kind WHEN 'offer' THEN g ->> 'key' END AS group_key,
    CASE kind WHEN 'offer' THEN g ->> 'label' ELSE g ->> 'group_name' END AS group_name,
    CASE WHEN kind = 'tag' AND (g ->> 'selection_rule') IN ('單選', '多選')
        THEN (g ->> 'selection_rule') = '多選' END AS is_multi,
    entries[entry_no] AS entry
FROM (SELECT *, unnest(generate_series(least(len(entries), 1), len(entries))) AS entry_no FROM grouped)
