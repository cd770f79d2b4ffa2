-- Uses: logged_events, read_event_log
SELECT tenant_id, event_type, occurred_at::DATE AS usage_date,
    count(*) FILTER (unread) AS unread_events,
    count(*) FILTER (NOT unread) AS read_events,
    (sum(amount) FILTER (unread))::VARCHAR::DOUBLE AS unread_quantity,
    min(logged_at) FILTER (unread) AS oldest_unread_at
FROM (SELECT *, seq IN (SELECT seq FROM read_event_log) AS unread FROM logged_events)
WHERE amount IS NOT NULL
GROUP BY 1, 2, 3
HAVING unread_events > 0
