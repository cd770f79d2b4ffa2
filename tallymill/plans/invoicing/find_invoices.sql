SELECT id, tenant_id, period_start, period_end, total_cents, line_items, status, created_at
FROM invoices
WHERE status = 'finalized' AND period_start >= '2023-10-01' AND period_start < '2024-01-01'
    AND tenant_id IN (SELECT tenant_id FROM invoice_requests WHERE tenant_id <> '')
