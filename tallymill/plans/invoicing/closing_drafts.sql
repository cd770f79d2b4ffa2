-- The drafts that closing a month stores, without their ids, which may be any unused numbers.
-- Uses: priced_days
SELECT t.id AS tenant_id, TIMESTAMPTZ '2023-12-01' AS period_start,
    TIMESTAMPTZ '2024-01-01' AS period_end, 'draft' AS status,
    TIMESTAMPTZ '2024-01-22' AS created_at, count(total_cents) AS line_count,
    coalesce(sum(total_cents), 0)::BIGINT AS total_cents
FROM tenants t LEFT JOIN priced_days p ON p.tenant_id = t.id AND month_start = '2023-12-01'
WHERE t.id NOT IN (
    SELECT tenant_id FROM invoices WHERE status = 'finalized' AND period_start = '2023-12-01'
)
GROUP BY t.id
