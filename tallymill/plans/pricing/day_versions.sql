-- Each stored day with every version of its plan.
-- Uses: stored_days, seated_plans
SELECT *, total_quantity AS quantity,
    effective_at = max(effective_at) FILTER (effective_at <= window_start)
        OVER (PARTITION BY tenant_id, event_type, window_start) AS is_in_force
FROM stored_days JOIN seated_plans USING (tenant_id, event_type)
