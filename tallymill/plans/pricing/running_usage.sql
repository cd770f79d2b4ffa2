-- Each audited event with its day's total so far and the plan in force that day.
-- Uses: audited_events, seated_plans
SELECT e.id, e.occurred_at, e.midnight, p.*,
    (sum(amount) OVER (
        PARTITION BY e.tenant_id, e.event_type, midnight ORDER BY occurred_at, id
    ))::VARCHAR::DOUBLE AS quantity
FROM (SELECT *, date_trunc('day', occurred_at) AS midnight FROM audited_events) e
ASOF JOIN seated_plans p
    ON p.tenant_id = e.tenant_id AND p.event_type = e.event_type AND p.effective_at <= e.midnight
