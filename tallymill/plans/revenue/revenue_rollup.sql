-- Uses: priced_days
SELECT month_start, event_type, plan_type, count(*) AS line_count,
    count(DISTINCT tenant_id) AS tenant_count,
    sum(greatest(total_cents, 0))::BIGINT AS charge_cents,
    sum(least(total_cents, 0))::BIGINT AS credit_cents,
    sum(total_cents)::BIGINT AS net_cents
FROM priced_days
WHERE total_cents IS NOT NULL
GROUP BY CUBE (month_start, event_type, plan_type)
HAVING count(*) > 0
