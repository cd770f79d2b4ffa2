SELECT id, tenant_id, total_cents, status AS old_status, CASE
    WHEN status <> 'draft' OR period_start <> '2023-12-01' THEN status
    WHEN bool_or(status = 'finalized') OVER (PARTITION BY tenant_id, period_start) THEN 'void'
    WHEN row_number() OVER (
        PARTITION BY tenant_id, period_start, status ORDER BY created_at DESC, id DESC
    ) = 1 THEN 'finalized'
    ELSE 'void'
END AS status
FROM invoices
