-- Uses: metered_submissions AS to_price, with_prices
SELECT tenant_id, date_trunc('month', window_start) AS period_start, count(*) AS line_count,
    sum(total_cents)::BIGINT AS total_cents
FROM with_prices
WHERE total_cents IS NOT NULL
GROUP BY 1, 2
