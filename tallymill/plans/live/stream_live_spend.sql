-- Uses: corrected_days AS to_price, with_prices
SELECT tenant_id, count(*) AS line_count, sum(total_cents)::BIGINT AS total_cents
FROM with_prices
WHERE total_cents IS NOT NULL
GROUP BY tenant_id
