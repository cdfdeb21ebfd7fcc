SELECT *, (
    SELECT greatest(max(id), 0) FROM deals WHERE loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
) AS mark
FROM deals WHERE id > mark
