-- Bisects between an allowance that is affordable and one that is not.
-- Uses: priced_days
WITH RECURSIVE days AS (
    SELECT event_type, trunc(quantity)::HUGEINT AS units, price, total_cents FROM priced_days
    WHERE is_in_force AND plan_type = 'per_request' AND quantity >= 1 AND total_cents > 0
), bounds AS (
    SELECT event_type, {low: 0::HUGEINT, high: max(units)} AS b FROM days GROUP BY 1
    UNION ALL
    SELECT event_type, if(
        10 * sum(least(units, (b.low + b.high) // 2) * price) <= sum(total_cents),
        {low: (b.low + b.high) // 2, high: b.high},
        {low: b.low, high: (b.low + b.high) // 2})
    FROM bounds JOIN days USING (event_type) WHERE b.high - b.low > 1
    GROUP BY event_type, b
)
SELECT event_type, sum(total_cents)::BIGINT AS revenue_cents, free_units,
    sum(least(units, free_units) * price)::BIGINT AS cost_cents,
    count(*) FILTER (units <= free_units) AS free_rows
FROM days
JOIN (SELECT event_type, max(b.low)::BIGINT AS free_units FROM bounds GROUP BY 1) USING (event_type)
GROUP BY event_type, free_units
