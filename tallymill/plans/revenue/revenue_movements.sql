-- Uses: paying_tenants
WITH moves AS (
    SELECT month_start, coalesce(earlier, 0) AS was, coalesce(revenue_cents, 0) AS has,
        month_start = min(month_start) OVER (PARTITION BY tenant_id) AS is_first
    FROM paying_tenants
    FULL JOIN (
        SELECT month_start + INTERVAL 1 MONTH AS month_start, tenant_id, revenue_cents AS earlier
        FROM paying_tenants
    ) USING (month_start, tenant_id)
)
SELECT month_start,
    coalesce(sum(was), 0)::BIGINT AS opening_cents,
    coalesce(sum(has) FILTER (was = 0 AND is_first), 0)::BIGINT AS new_cents,
    coalesce(sum(has) FILTER (was = 0 AND NOT is_first), 0)::BIGINT AS returning_cents,
    coalesce(sum(has - was) FILTER (has > was AND was > 0), 0)::BIGINT AS expansion_cents,
    coalesce(sum(was - has) FILTER (was > has AND has > 0), 0)::BIGINT AS contraction_cents,
    coalesce(sum(was) FILTER (has = 0), 0)::BIGINT AS lost_cents,
    coalesce(sum(has), 0)::BIGINT AS closing_cents
FROM range(TIMESTAMPTZ '2023-09-01', TIMESTAMPTZ '2024-01-01', INTERVAL 1 MONTH) m (month_start)
LEFT JOIN moves USING (month_start)
GROUP BY month_start
