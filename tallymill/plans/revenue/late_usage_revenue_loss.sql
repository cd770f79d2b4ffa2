-- Uses: lossy_day_versions AS to_price, with_prices
SELECT tenant_id, event_type, usage_date, lost_events, counted_events, lost_quantity,
    coalesce(sum(factor * total_cents::HUGEINT) FILTER (quantity IS NOT NULL), 0)::BIGINT
        AS lost_cents
FROM with_prices
GROUP BY ALL
