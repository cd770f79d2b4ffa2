-- Each plan version with its tenant's seats.
-- Uses: typed_plans
SELECT p.*, seats FROM typed_plans p JOIN tenants t ON t.id = p.tenant_id
