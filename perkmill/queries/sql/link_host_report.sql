SELECT lower(regexp_extract(url, '://([^/?#:]*)', 1)) AS host, count(*) AS n_hits,
    count(DISTINCT url) AS n_urls, count(*) FILTER (contains(url, 'blognest.example')) AS n_passed,
    host = 'blognest.example' OR ends_with(host, '.blognest.example') AS is_blog_host,
    CASE WHEN is_blog_host THEN n_hits - n_passed ELSE n_passed END AS n_misjudged
FROM search_hits GROUP BY host
