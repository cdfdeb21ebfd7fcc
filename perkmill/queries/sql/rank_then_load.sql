SELECT * EXCLUDE (run_id, brand, promo_type, expire_date, source),
    []::STRUCT(brand VARCHAR, category VARCHAR, promo_type VARCHAR, need_member BOOLEAN,
        only_birthday_month BOOLEAN, expire_date VARCHAR, rule_text VARCHAR)[] AS rules
FROM rank_articles
