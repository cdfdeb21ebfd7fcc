SELECT run_id, city_key, query_ord, sum(is_read::INT)::INT AS n_pages,
    sum(is_read::INT * n_items)::INT AS n_links
FROM search_page_outcomes WHERE outcome <> 'failed' AND page_no BETWEEN 1 AND 3 GROUP BY ALL
