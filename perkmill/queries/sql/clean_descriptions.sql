SELECT brand_id, trim(clean[1:100], ' ') AS description, length(clean)::INT AS full_length
FROM (
    SELECT brand_id,
        regexp_replace(coalesce(description, ''), '<[a-zA-Z/!?][^>]*>', ' ', 'g') AS untagged,
        untagged.replace('&nbsp;', ' ').replace('&lt;', '<').replace('&gt;', '>')
            .replace('&quot;', '"').replace('&amp;', '&') AS decoded,
        regexp_replace(decoded, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]', ' ', 'g') AS spaced,
        regexp_replace(spaced, '[\x{FFFD}\p{Cc}\p{Cf}\p{Co}]', '', 'g') AS legible,
        trim(regexp_replace(legible, ' +', ' ', 'g'), ' ') AS clean
    FROM restaurants
)
