SELECT url, fetch_id, title, text, length(text)::INT AS text_length FROM fetch_texts
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
