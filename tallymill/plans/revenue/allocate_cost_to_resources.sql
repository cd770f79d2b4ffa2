-- Uses: priced_days, audited_events
WITH charges AS (
    SELECT tenant_id, event_type, sum(total_cents) AS charge FROM priced_days
    WHERE month_start = '2023-12-01' AND total_cents IS NOT NULL
    GROUP BY 1, 2
), weights AS (
    SELECT tenant_id, event_type, coalesce(resource_id, '') AS resource_id, sum(amount) AS weight,
        replace(sum(amount)::VARCHAR, '.', '')::HUGEINT AS billionths
    FROM audited_events
    WHERE quantity > 0 AND occurred_at >= '2023-12-01' AND occurred_at < '2024-01-01'
    GROUP BY 1, 2, 3
    HAVING weight > 0
), shares AS (
    SELECT *, abs(charge) * billionths // sum(billionths) OVER series AS whole,
        abs(charge) * billionths % sum(billionths) OVER series AS remainder
    FROM charges JOIN weights USING (tenant_id, event_type)
    WINDOW series AS (PARTITION BY tenant_id, event_type)
)
SELECT tenant_id, event_type, resource_id, weight::VARCHAR::DOUBLE AS weight,
    (sign(charge) * (whole + (
        row_number() OVER (series ORDER BY remainder DESC, resource_id)
        <= abs(charge) - sum(whole) OVER series
    )::INTEGER))::BIGINT AS allocated_cents
FROM shares
WINDOW series AS (PARTITION BY tenant_id, event_type)
UNION ALL
SELECT tenant_id, event_type, '', 0, charge::BIGINT
FROM charges ANTI JOIN weights USING (tenant_id, event_type)
