-- Title and text of every download, and its HTML without comments, scripts and styles.
WITH visible AS (
    SELECT *, regexp_replace(
        html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', '<!>', 'g') AS shown
    FROM (SELECT DISTINCT * FROM page_fetches WHERE html IS NOT NULL)
), stretches AS (
    SELECT *, list_prepend(
        regexp_extract(shown, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1),
        regexp_split_to_array(shown, '<[a-zA-Z/!?][^>]*>')) AS raw
    FROM visible
), decoded AS (
    SELECT *, list_transform(raw, lambda s: regexp_replace(coalesce(array_to_string(list_transform(
        regexp_extract_all(s, '&#?\w+;|[^&]+|&'),
        lambda p: CASE
            WHEN regexp_full_match(p, '&#\d+;') THEN chr(p[3:-2]::INT)
            WHEN regexp_full_match(p, '(?i)&#x[0-9a-f]+;') THEN chr(('0x' || p[4:-2])::INT)
            WHEN p = '&amp;' THEN '&' WHEN p = '&lt;' THEN '<' WHEN p = '&gt;' THEN '>'
            WHEN p = '&quot;' THEN '"' WHEN p = '&apos;' THEN '''' WHEN p = '&nbsp;' THEN chr(160)
            ELSE p END), ''), ''), :outer_space, '', 'g')) AS clean
    FROM stretches
)
SELECT url, fetch_id, fetched_at, http_status, shown, clean[1] AS title,
    coalesce(array_to_string(list_filter(clean[2:], lambda s: s <> ''), ' '), '') AS text
FROM decoded
