SELECT (position + 49) // 50 AS batch_no, min(id) AS first_id, max(id) AS last_id, count(*) AS n_rows
FROM (SELECT id, row_number() OVER (ORDER BY id) AS position FROM deals WHERE id > 0)
GROUP BY ALL
