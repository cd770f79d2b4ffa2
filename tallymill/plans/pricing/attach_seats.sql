-- Uses: stored_days
SELECT tenant_id, event_type, window_start, total_quantity, seats
FROM stored_days JOIN tenants ON tenants.id = tenant_id
