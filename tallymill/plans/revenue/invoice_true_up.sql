-- Uses: priced_days
WITH billed AS (
    SELECT tenant_id, date_trunc('month', period_start) AS month_start, count(*) AS bills,
        sum(total_cents) AS billed
    FROM invoices WHERE status = 'finalized' AND tenant_id IN (SELECT id FROM tenants)
    GROUP BY 1, 2
), due AS (
    SELECT tenant_id, month_start, sum(total_cents) AS due FROM priced_days GROUP BY 1, 2
)
SELECT tenant_id, month_start, coalesce(bills, 0) AS invoice_count,
    coalesce(billed.billed, 0)::BIGINT AS billed_cents, coalesce(due.due, 0)::BIGINT AS due_cents,
    due_cents - billed_cents AS adjustment_cents,
    if(adjustment_cents > 0, 'charge', 'credit') AS kind
FROM billed FULL JOIN due USING (tenant_id, month_start)
WHERE month_start >= '2023-10-01' AND month_start < '2024-01-01' AND adjustment_cents <> 0
