-- Uses: audited_days AS to_price, with_prices
WITH months AS (
    SELECT unnest([TIMESTAMPTZ '2023-12-01', TIMESTAMPTZ '2024-01-01']) AS period_start
), drafts AS (
    SELECT t.tenant_id, period_start, 'draft' AS status, TIMESTAMPTZ '2024-02-01 12:00:00' AS created_at,
        count(total_cents) AS new_lines, coalesce(sum(total_cents), 0)::BIGINT AS total_cents
    FROM (
        SELECT id AS tenant_id, period_start FROM tenants, months
        EXCEPT
        SELECT tenant_id, period_start FROM invoices WHERE status = 'finalized'
    ) t
    LEFT JOIN with_prices p
        ON p.tenant_id = t.tenant_id AND date_trunc('month', window_start) = period_start
    GROUP BY 1, 2
), settled AS (
    SELECT *, CASE
        WHEN status <> 'draft' THEN status
        WHEN bool_or(status = 'finalized') OVER (PARTITION BY tenant_id, period_start) THEN 'void'
        WHEN row_number() OVER (
            PARTITION BY tenant_id, period_start, status ORDER BY created_at DESC, id DESC NULLS FIRST
        ) = 1 THEN 'finalized'
        ELSE 'void'
    END AS outcome
    FROM (FROM invoices SEMI JOIN months USING (period_start) UNION ALL BY NAME FROM drafts)
)
SELECT tenant_id, period_start, count(*) FILTER (outcome = 'finalized') AS finalized_invoices,
    count(*) FILTER (outcome = 'void') AS void_invoices,
    coalesce(sum(total_cents) FILTER (outcome = 'finalized'), 0)::BIGINT AS finalized_cents,
    max(new_lines) AS new_lines
FROM settled
GROUP BY 1, 2
