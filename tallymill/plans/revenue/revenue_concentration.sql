-- Uses: paying_tenants
SELECT *, row_number() OVER ranked AS revenue_rank,
    revenue_cents / sum(revenue_cents) OVER one_month AS revenue_share,
    sum(revenue_cents) OVER ranked / sum(revenue_cents) OVER one_month AS cumulative_share
FROM paying_tenants
WINDOW one_month AS (PARTITION BY month_start),
    ranked AS (PARTITION BY month_start ORDER BY revenue_cents DESC, tenant_id)
