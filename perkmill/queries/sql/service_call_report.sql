WITH http AS (
    SELECT 'search' AS service, response_id AS id, requested_at AS called, http_status
    FROM search_responses
    UNION SELECT 'fetch', fetch_id, fetched_at, http_status FROM page_fetches
    UNION SELECT 'places', lookup_id, requested_at, http_status FROM place_responses
), calls AS (
    SELECT service, id, called, http_status IS DISTINCT FROM 200 AS failed,
        http_status = 429 AS throttled
    FROM http
    UNION SELECT 'model', reply_id, replied_at, error_text IS NOT NULL,
        regexp_matches(error_text, '429|Resource exhausted')
    FROM model_replies
)
SELECT service, clock::DATE AS call_date, count(*) AS n_calls, count(*) FILTER (failed) AS n_failed,
    count(*) FILTER (throttled) AS n_throttled, max(in_minute) AS peak_per_minute
FROM (
    SELECT *, make_timestamp(epoch_us(called)) AS clock,
        count(*) OVER (PARTITION BY service, date_trunc('minute', clock)) AS in_minute
    FROM calls
)
GROUP BY ALL
