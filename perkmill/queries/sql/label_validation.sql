SELECT reply_id, brand_id, verdict,
    CASE WHEN verdict = 'accepted' THEN length(description) BETWEEN 50 AND 100 END AS length_ok
FROM judged_answers
