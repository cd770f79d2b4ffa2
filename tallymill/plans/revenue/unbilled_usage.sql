-- Uses: price_usage
SELECT tenant_id, event_type, month_start, reason, count(*) AS usage_days,
    sum(event_count)::BIGINT AS event_count,
    coalesce(sum(amount), 0)::VARCHAR::DOUBLE AS total_quantity
FROM (
    SELECT *, CASE
        WHEN tenant_id NOT IN (SELECT id FROM tenants) THEN 'unknown_tenant'
        WHEN (tenant_id, event_type) NOT IN (SELECT (tenant_id, event_type) FROM pricing_plans)
            THEN 'no_plan'
        ELSE 'pricing_failed'
    END AS reason
    FROM stored_days ANTI JOIN price_usage USING (tenant_id, event_type, window_start)
)
GROUP BY 1, 2, 3, 4
