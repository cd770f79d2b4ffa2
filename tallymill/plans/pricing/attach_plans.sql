-- Uses: stored_days, typed_plans
SELECT tenant_id, event_type, window_start, effective_at, total_quantity, plan_type, error
FROM stored_days JOIN typed_plans USING (tenant_id, event_type)
