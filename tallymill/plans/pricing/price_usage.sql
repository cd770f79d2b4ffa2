-- Uses: priced_days
SELECT tenant_id, event_type, window_start, effective_at, window_end, plan_type, quantity,
    total_cents
FROM priced_days
WHERE total_cents IS NOT NULL
