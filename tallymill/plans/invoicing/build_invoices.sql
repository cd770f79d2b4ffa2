-- Uses: invoice_lines
SELECT t.id AS tenant_id, TIMESTAMPTZ '2024-01-01' AS period_start,
    TIMESTAMPTZ '2024-01-20 12:00:00' AS period_end,
    list(
        struct_pack(description, quantity, unit_price_cents, total_cents)
        ORDER BY window_start, description, effective_at
    ) FILTER (l.tenant_id IS NOT NULL) AS line_items,
    coalesce(sum(total_cents), 0)::BIGINT AS total_cents,
    TIMESTAMPTZ '2024-01-20 12:00:00' AS generated_at
FROM tenants t LEFT JOIN invoice_lines l ON l.tenant_id = t.id
GROUP BY t.id
