-- Uses: offered_plans
SELECT 'tenant_imports' AS table_name, seq, reason FROM offered_tenants WHERE reason IS NOT NULL
UNION ALL
SELECT 'plan_imports', seq, reason FROM offered_plans WHERE reason IS NOT NULL
