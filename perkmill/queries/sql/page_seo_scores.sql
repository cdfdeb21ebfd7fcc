SELECT url, url_points, length_points, domain_points, seo_score
FROM page_texts JOIN fetch_scores USING (fetch_id)
