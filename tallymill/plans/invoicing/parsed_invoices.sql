-- Each stored invoice with its typed `lines`, which are null unless all of them are sound.
SELECT *, CASE
    WHEN json_type(line_items) = 'ARRAY' AND len(list_filter(typed, lambda l:
        l.description IS NULL OR l.quantity IS NULL
        OR l.unit_price_cents IS NULL OR l.total_cents IS NULL)) = 0
    THEN typed
END AS lines
FROM (
    SELECT *, list_transform(json_extract(line_items, '$[*]'), lambda l: {
        description: if(json_type(l, '$.description') = 'VARCHAR', l ->> 'description', NULL),
        quantity: if(json_type(l, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(l ->> 'quantity' AS DOUBLE), NULL),
        unit_price_cents: if(json_type(l, '$.unit_price_cents') IN ('BIGINT', 'UBIGINT'),
            try_cast(l ->> 'unit_price_cents' AS BIGINT), NULL),
        total_cents: if(json_type(l, '$.total_cents') IN ('BIGINT', 'UBIGINT'),
            try_cast(l ->> 'total_cents' AS BIGINT), NULL)
    }) AS typed
    FROM invoices
)
