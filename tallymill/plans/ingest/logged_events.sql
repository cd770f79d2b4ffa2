-- The log's usable events. `amount` is the quantity at nine decimals, or null if it is absurd.
-- Uses: decoded_texts
SELECT seq, logged_at, tenant_id, event_id, event_type, quantity, resource_id, occurred_at, tags,
    CASE WHEN abs(quantity) < 1e19 THEN quantity::VARCHAR::DECIMAL(38, 9) END AS amount
FROM event_log JOIN (FROM decoded_texts WHERE source = 'event_log') USING (seq)
WHERE tenant_id IS NOT NULL AND event_id IS NOT NULL AND event_type IS NOT NULL
    AND occurred_at IS NOT NULL
