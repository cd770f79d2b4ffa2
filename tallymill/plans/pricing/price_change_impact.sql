-- Prices days under the stored and the admitted plans alike, then picks the two to compare.
-- Uses: plans_after_import AS pricing_plans, priced_days
WITH changes AS (
    SELECT tenant_id, event_type, max(effective_at) AS new_at,
        max(effective_at) FILTER (NOT is_imported) AS old_at
    FROM pricing_plans WHERE effective_at <= '2024-02-01'
    GROUP BY 1, 2
    HAVING new_at IS DISTINCT FROM old_at
)
SELECT tenant_id, event_type,
    count(*) FILTER (effective_at = new_at) AS usage_days,
    coalesce(sum(total_cents) FILTER (effective_at = old_at), 0)::BIGINT AS old_cents,
    coalesce(sum(total_cents) FILTER (effective_at = new_at), 0)::BIGINT AS new_cents,
    new_cents - old_cents AS change_cents,
    count(*) FILTER (effective_at = new_at AND total_cents IS NULL) AS failed_days
FROM priced_days JOIN changes USING (tenant_id, event_type)
WHERE month_start = '2023-12-01'
GROUP BY 1, 2
