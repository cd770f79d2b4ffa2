WITH dated AS (
    SELECT 'usage_aggregates' AS table_name, tenant_id, updated_at AS since FROM usage_aggregates
    UNION ALL
    SELECT 'tenants', id, created_at FROM tenants
    UNION ALL
    SELECT 'pricing_plans', tenant_id, effective_at FROM pricing_plans
)
SELECT table_name, count(since) AS row_count, count(DISTINCT tenant_id) AS tenant_count,
    max(since) FILTER (since <= TIMESTAMPTZ '2024-01-20 12:00:00+00') AS newest_at,
    count(*) FILTER (since > TIMESTAMPTZ '2024-01-20 12:00:00+00') AS future_rows
FROM (VALUES ('usage_aggregates'), ('tenants'), ('pricing_plans')) AS names(table_name)
LEFT JOIN dated USING (table_name)
GROUP BY table_name
