-- Uses: plans_after_import
SELECT id AS tenant_id, name, seats, created_at, is_new,
    count(effective_at) AS plan_versions,
    count(*) FILTER (is_imported) AS new_plan_versions,
    max(effective_at) AS latest_effective_at
FROM (
    SELECT id, name, seats, created_at, false AS is_new FROM tenants
    UNION ALL
    SELECT id, name, seats, created_at, true FROM offered_tenants WHERE reason IS NULL
) t
LEFT JOIN plans_after_import p ON p.tenant_id = t.id
GROUP BY 1, 2, 3, 4, 5
