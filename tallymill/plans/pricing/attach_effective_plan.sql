-- Uses: priced_days
SELECT tenant_id, event_type, window_start, effective_at, seats, plan_type, quantity, total_cents
FROM priced_days
WHERE is_in_force
