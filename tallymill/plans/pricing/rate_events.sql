-- Uses: running_usage AS to_price, with_prices
SELECT id, tenant_id, event_type, midnight::DATE AS usage_date, quantity AS running_quantity,
    total_cents AS running_cents,
    total_cents - lag(total_cents, 1, 0) OVER (one_day ORDER BY occurred_at, id) AS charge_cents
FROM with_prices
WINDOW one_day AS (PARTITION BY tenant_id, event_type, midnight)
QUALIFY bool_and(total_cents IS NOT NULL) OVER one_day
