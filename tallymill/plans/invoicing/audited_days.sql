-- The day totals of the audit log once it holds all logged events, with every plan version.
-- Uses: plans_after_import AS pricing_plans, tenants_after_import AS tenants
-- Uses: append_usage_log, seated_plans
WITH days AS (
    SELECT tenant_id, event_type, date_trunc('day', occurred_at) AS window_start,
        sum(quantity::VARCHAR::DECIMAL(38, 9))::VARCHAR::DOUBLE AS quantity
    FROM (FROM usage_events UNION ALL BY NAME FROM append_usage_log)
    WHERE abs(quantity) < 1e19
    GROUP BY 1, 2, 3
)
FROM days JOIN seated_plans USING (tenant_id, event_type)
