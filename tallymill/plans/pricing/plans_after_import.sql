-- The stored plan versions together with the admitted ones.
-- Uses: offered_plans
SELECT tenant_id, event_type, config, effective_at, false AS is_imported FROM main.pricing_plans
UNION ALL
SELECT tenant_id, event_type, config, effective_at, true FROM offered_plans WHERE reason IS NULL
