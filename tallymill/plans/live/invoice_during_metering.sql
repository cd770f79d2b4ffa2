-- Uses: finished_days_at_noon AS to_price, with_prices
SELECT as_of, tenant_id, coalesce(lines, 0) AS line_count, coalesce(cents, 0)::BIGINT AS total_cents,
    coalesce(events, 0)::BIGINT AS running_events
FROM (SELECT as_of, id AS tenant_id FROM (SELECT DISTINCT as_of FROM days_at_noon), tenants)
LEFT JOIN (
    SELECT as_of, tenant_id, count(total_cents) AS lines, sum(total_cents) AS cents
    FROM with_prices GROUP BY 1, 2
) USING (as_of, tenant_id)
LEFT JOIN (
    SELECT as_of, tenant_id, sum(event_count) AS events
    FROM days_at_noon WHERE window_start = date_trunc('day', as_of) GROUP BY 1, 2
) USING (as_of, tenant_id)
