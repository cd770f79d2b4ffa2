-- Uses: price_usage
SELECT tenant_id, window_start, effective_at, event_type AS description, quantity,
    total_cents // greatest(1, trunc(quantity)::BIGINT) AS unit_price_cents, total_cents
FROM price_usage
WHERE window_start >= '2024-01-01' AND window_end <= '2024-01-20 12:00:00'
