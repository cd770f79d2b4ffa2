SELECT id, row_number() OVER (ORDER BY occurred_at, id) AS line_no, tenant_id, event_id,
    event_type, quantity, resource_id, occurred_at, ingested_at
FROM usage_events
WHERE occurred_at >= '2023-12-01' AND occurred_at < '2024-01-01' AND tenant_id = (
    SELECT tenant_id FROM usage_events GROUP BY 1 ORDER BY count(*) DESC, tenant_id LIMIT 1
)
