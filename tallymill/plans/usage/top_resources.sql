-- Uses: audited_events
SELECT tenant_id, event_type, month_start,
    (row_number() OVER (
        PARTITION BY tenant_id, event_type, month_start ORDER BY total_quantity DESC, resource_id
    ))::INTEGER AS usage_rank,
    resource_id, total_quantity, event_count
FROM (
    SELECT tenant_id, event_type, date_trunc('month', occurred_at) AS month_start, resource_id,
        sum(amount)::VARCHAR::DOUBLE AS total_quantity, count(*) AS event_count
    FROM audited_events WHERE resource_id <> ''
    GROUP BY ALL
)
QUALIFY usage_rank <= 5
