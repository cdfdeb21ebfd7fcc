SELECT file_name, line_no,
    CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
        WHEN json_valid(raw_line) THEN 'not_object' ELSE 'malformed' END AS reason,
    raw_line
FROM article_lines ANTI JOIN object_lines USING (file_name, line_no)
