-- The offered plans with their defaults, and the reason why each is refused, if it is.
-- Uses: offered_tenants
WITH formed AS (
    SELECT * REPLACE (coalesce(effective_at, received_at) AS effective_at), CASE
        WHEN tenant_id IS NULL OR event_type IS NULL OR config IS NULL THEN 'null_column'
        WHEN NOT json_valid(config) OR regexp_matches(
            regexp_replace(config, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN 'invalid_json'
        WHEN tenant_id NOT IN (
            SELECT id FROM tenants UNION SELECT id FROM offered_tenants WHERE reason IS NULL)
            THEN 'orphan_plan'
    END AS fault
    FROM plan_imports
)
SELECT f.seq, f.tenant_id, f.event_type, f.config, f.effective_at, coalesce(fault, CASE
    WHEN stored.config IS NOT NULL OR row_number() OVER (
        PARTITION BY f.tenant_id, f.event_type, f.effective_at, fault ORDER BY received_at, seq
    ) > 1 THEN 'duplicate_key'
END) AS reason
FROM formed f LEFT JOIN main.pricing_plans stored USING (tenant_id, event_type, effective_at)
