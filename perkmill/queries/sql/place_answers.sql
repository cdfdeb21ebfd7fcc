-- The distinct place responses that are answers.
SELECT * FROM (
    SELECT DISTINCT lookup_id, place_query, requested_at,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM place_responses WHERE http_status = 200
)
WHERE json_type(doc) = 'OBJECT'
