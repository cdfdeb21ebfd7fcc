WITH replies AS (
    SELECT DISTINCT brand_id, pass_no, attempt, reply_id, error_text, NOT regexp_matches(
        coalesce(error_text, ''), '429|500|503|504|Resource exhausted|Service Unavailable') AS final
    FROM model_replies
), counted AS (
    SELECT *, sum(final::INT) OVER (PARTITION BY brand_id, pass_no ORDER BY attempt, reply_id) AS seen
    FROM replies
), calls AS (
    SELECT brand_id, pass_no,
        coalesce(min(CASE WHEN error_text IS NULL THEN 'answered' ELSE 'failed' END)
            FILTER (final AND seen = 1), 'pending') AS outcome,
        min(reply_id) FILTER (final AND seen = 1) AS reply_id, count(*) FILTER (seen = 0) AS n_retries
    FROM counted GROUP BY ALL
)
SELECT *, [0, 2, 6, 14, 30, 62][least(n_retries, 5) + 1] + 60 * greatest(n_retries - 5, 0)
    AS wait_seconds
FROM calls
