WITH RECURSIVE shared AS (
    FROM (SELECT DISTINCT resource_id, tenant_id FROM usage_events WHERE resource_id <> '')
    QUALIFY count(*) OVER (PARTITION BY resource_id) <= 10
), links AS (
    SELECT DISTINCT a.tenant_id AS other, b.tenant_id AS onward
    FROM shared a JOIN shared b USING (resource_id)
), reach AS (
    SELECT DISTINCT tenant_id, tenant_id AS other FROM usage_events
    UNION
    SELECT tenant_id, onward FROM reach JOIN links USING (other)
)
SELECT tenant_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY tenant_id
