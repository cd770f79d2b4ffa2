-- Uses: priced_days
SELECT tenant_id, event_type, window_start, effective_at, quantity, price AS price_cents,
    total_cents
FROM priced_days
WHERE total_cents IS NOT NULL AND plan_type = 'per_request'
