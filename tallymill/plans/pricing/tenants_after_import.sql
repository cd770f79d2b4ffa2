-- The stored tenants together with the admitted ones.
-- Uses: offered_tenants
SELECT id, name, seats, created_at FROM main.tenants
UNION ALL
SELECT id, name, seats, created_at FROM offered_tenants WHERE reason IS NULL
