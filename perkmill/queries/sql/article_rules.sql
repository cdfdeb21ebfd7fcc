SELECT file_name, line_no, rule_no::INT AS rule_no, city_name, source_url, unnest(rules[rule_no])
FROM (
    SELECT *, unnest(generate_series(least(len(rules), 1), len(rules))) AS rule_no
    FROM conformed_articles
)
