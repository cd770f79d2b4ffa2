-- The days that lost an event to lateness, with their total with and without the lost ones.
-- Uses: event_windows
SELECT tenant_id, event_type, window_start::DATE AS usage_date,
    count(*) FILTER (is_too_late) AS lost_events,
    count(*) FILTER (NOT is_too_late) AS counted_events,
    (sum(amount) FILTER (is_too_late))::VARCHAR::DOUBLE AS lost_quantity,
    (sum(amount) FILTER (NOT is_too_late))::VARCHAR::DOUBLE AS counted_quantity,
    sum(amount)::VARCHAR::DOUBLE AS full_quantity
FROM event_windows
WHERE window_duration = '1 day'
GROUP BY 1, 2, 3
HAVING lost_events > 0
