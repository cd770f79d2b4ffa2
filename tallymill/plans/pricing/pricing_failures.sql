-- Uses: priced_days
SELECT tenant_id, event_type, window_start, effective_at, quantity,
    coalesce(error, 'overflow') AS reason
FROM priced_days
WHERE total_cents IS NULL
