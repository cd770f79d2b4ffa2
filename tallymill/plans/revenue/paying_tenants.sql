-- Finalized revenue per month and tenant, where it is above 0.
SELECT date_trunc('month', period_start) AS month_start, tenant_id,
    sum(total_cents)::BIGINT AS revenue_cents
FROM invoices
WHERE status = 'finalized'
GROUP BY 1, 2
HAVING revenue_cents > 0
