-- Uses: logged_events
SELECT tenant_id, event_id, count(*) AS times_logged, min(seq) FILTER (n = 1) AS first_seq,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
    (sum(amount) FILTER (n > 1))::VARCHAR::DOUBLE AS extra_quantity
FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, event_id ORDER BY logged_at, seq) AS n
    FROM logged_events WHERE amount IS NOT NULL
)
GROUP BY tenant_id, event_id
HAVING count(*) > 1
