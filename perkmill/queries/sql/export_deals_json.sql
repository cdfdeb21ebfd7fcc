SELECT id, brand, expire_date, strftime(origin.published_on, '%Y-%m-%d') AS published_on,
    replace(strftime(make_timestamp(epoch_us(origin.fetched_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
        '.000000', '') AS fetched_at,
    replace(strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
        '.000000', '') AS loaded_at
FROM deals
