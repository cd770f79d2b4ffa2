-- Each stored day and each month's total, with the plan in force when the month began.
-- Uses: stored_days, seated_plans
SELECT u.month_start, u.is_month, u.quantity, p.*
FROM (
    SELECT tenant_id, event_type, month_start, false AS is_month, total_quantity AS quantity
    FROM stored_days WHERE amount IS NOT NULL
    UNION ALL
    SELECT tenant_id, event_type, month_start, true, sum(amount)::VARCHAR::DOUBLE
    FROM stored_days WHERE amount IS NOT NULL GROUP BY 1, 2, 3
) u
ASOF JOIN seated_plans p
    ON p.tenant_id = u.tenant_id AND p.event_type = u.event_type AND p.effective_at <= u.month_start
