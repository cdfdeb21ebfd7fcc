WITH formats AS (
    SELECT brand_id, label, count(*) OVER (PARTITION BY label) AS n
    FROM given_labels JOIN label_vocabulary USING (label) WHERE dimension = 'format'
)
SELECT a.label AS format_a, b.label AS format_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(*) FROM merge_current_labels) / (a.n * b.n) AS lift
FROM formats a JOIN formats b ON a.brand_id = b.brand_id AND a.label < b.label
GROUP BY a.label, b.label, a.n, b.n
