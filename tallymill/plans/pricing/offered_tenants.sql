-- The offered tenants with their defaults, and the reason why each is refused, if it is.
SELECT seq, id, name, coalesce(seats, 1) AS seats, coalesce(created_at, received_at) AS created_at,
    CASE
        WHEN id IS NULL OR name IS NULL THEN 'null_column'
        WHEN id IN (SELECT id FROM tenants)
            OR row_number() OVER (PARTITION BY id, name IS NULL ORDER BY received_at, seq) > 1
            THEN 'duplicate_key'
    END AS reason
FROM tenant_imports
