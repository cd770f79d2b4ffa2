-- Uses: days_and_months AS to_price, with_prices
SELECT tenant_id, event_type, month_start, plan_type,
    max(quantity) FILTER (is_month) AS month_quantity,
    (sum(total_cents) FILTER (NOT is_month))::BIGINT AS daily_cents,
    max(total_cents) FILTER (is_month) AS monthly_cents,
    daily_cents - monthly_cents AS difference_cents
FROM with_prices
GROUP BY 1, 2, 3, 4
HAVING count(total_cents) = count(*)
