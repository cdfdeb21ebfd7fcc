WITH stated AS (
    SELECT brand_key, source_url, id, unnest(['need_member', 'only_birthday_month']) AS flag_name,
        unnest([need_member, only_birthday_month]) AS flag
    FROM keyed_deals WHERE brand_key IS NOT NULL
), votes AS (
    SELECT brand_key, flag_name, source_url, arg_max(flag, id) AS vote
    FROM stated WHERE flag IS NOT NULL GROUP BY ALL
)
SELECT brand_key, flag_name, count(*) FILTER (vote) AS n_yes, count(*) FILTER (NOT vote) AS n_no,
    CASE WHEN n_yes <> n_no THEN n_yes > n_no END AS majority, n_yes * n_no > 0 AS is_disputed
FROM votes GROUP BY brand_key, flag_name
