SELECT run_id, city_key, candidate_no, url, fetch_id, title
FROM city_candidates JOIN page_texts USING (url)
