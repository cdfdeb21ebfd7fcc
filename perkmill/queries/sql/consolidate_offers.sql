WITH offers AS (
    SELECT DISTINCT *, regexp_replace(rule_text, :outer_space, '', 'g') AS offer_text
    FROM keyed_deals WHERE brand_key IS NOT NULL
)
SELECT brand_key, city, offer_text, count(*) AS n_deals, count(DISTINCT source_url) AS n_posts,
    min(loaded_at) AS first_seen_at, max(loaded_at) AS last_seen_at,
    arg_max(need_member, id) AS need_member,
    arg_max(only_birthday_month, id) AS only_birthday_month,
    arg_max(expire_date, id) AS expire_date
FROM offers WHERE offer_text <> '' GROUP BY brand_key, city, offer_text
