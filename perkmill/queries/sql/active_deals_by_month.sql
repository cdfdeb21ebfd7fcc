WITH written AS (
    SELECT DISTINCT id, city, date_trunc('month', make_timestamp(epoch_us(loaded_at))) AS loaded,
        regexp_replace(expire_date, :outer_space, '', 'g') AS expiry
    FROM keyed_deals
), spans AS (
    SELECT *, max(loaded) OVER () AS last_month,
        CASE WHEN regexp_full_match(expiry, '\d{4}\D\d\d?\D\d\d?日?') THEN date_trunc('month',
            try_strptime(expiry, ['%Y-%m-%d', '%Y/%m/%d', '%Y年%m月%d日'])) END AS expires
    FROM written
)
SELECT city, first_day::DATE AS month_start, count(expires) AS n_dated,
    count(*) - count(expires) AS n_open_ended, count(*) FILTER (expires = first_day) AS n_expiring
FROM (SELECT *, unnest(generate_series(loaded, last_month, INTERVAL 1 MONTH)) AS first_day FROM spans)
WHERE expires IS NULL OR first_day <= expires GROUP BY ALL
