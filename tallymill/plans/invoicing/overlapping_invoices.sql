WITH bills AS (FROM invoices WHERE status = 'finalized' AND period_start < period_end)
SELECT a.id AS first_id, b.id AS second_id, tenant_id,
    greatest(a.period_start, b.period_start) AS overlap_start,
    least(a.period_end, b.period_end) AS overlap_end,
    a.period_start = b.period_start AND a.period_end = b.period_end
        AND a.total_cents = b.total_cents AS same_bill
FROM bills a JOIN bills b USING (tenant_id)
WHERE a.id < b.id AND overlap_start < overlap_end
