-- The delivered lines that are JSON objects.
SELECT * FROM (
    SELECT file_name, line_no, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc
    FROM article_lines
)
WHERE json_type(doc) = 'OBJECT'
