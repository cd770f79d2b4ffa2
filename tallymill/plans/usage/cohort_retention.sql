-- Uses: stored_days
WITH tenant_months AS (
    SELECT id AS tenant_id, date_trunc('month', created_at) AS cohort_start,
        TIMESTAMPTZ '2023-10-01' + to_months(unnest([0, 1, 2, 3])) AS month_start
    FROM tenants
)
SELECT cohort_start, month_start,
    date_diff('month', cohort_start, month_start)::INTEGER AS age_months,
    count(*) AS cohort_size, count(active) AS active_tenants,
    count(active) / count(*) AS active_share
FROM tenant_months
LEFT JOIN (SELECT DISTINCT tenant_id, month_start, true AS active FROM stored_days)
    USING (tenant_id, month_start)
WHERE month_start >= cohort_start
GROUP BY 1, 2
