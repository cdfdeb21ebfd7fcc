WITH phrases AS (
    SELECT *, count(*) OVER (PARTITION BY phrase) AS n_with_phrase
    FROM (
        SELECT DISTINCT brand_id, substr(description, i, 3) AS phrase
        FROM (
            SELECT *, unnest(range(1, length(description))) AS i
            FROM restaurants SEMI JOIN merge_current_labels USING (brand_id)
        )
    )
    WHERE regexp_full_match(phrase, '[\x{4E00}-\x{9FFF}]{3}')
), counted AS (
    SELECT label, phrase, count(*) AS n_with_label, n_with_phrase
    FROM phrases JOIN given_labels USING (brand_id) GROUP BY ALL
)
SELECT label,
    row_number() OVER (
        PARTITION BY label ORDER BY n_with_label DESC, n_with_phrase, phrase)::INT AS standing,
    phrase, n_with_label, n_with_phrase
FROM counted JOIN label_vocabulary USING (label)
WHERE n_with_label >= 3 AND 4 * n_with_label >= 3 * n_with_phrase
    AND len(list_filter(terms, lambda t: contains(t, phrase) OR contains(phrase, t))) = 0
QUALIFY standing <= 10
