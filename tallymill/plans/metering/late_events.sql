-- Uses: event_windows
SELECT id, window_duration, tenant_id, event_type, quantity, occurred_at, window_end, seen_until
FROM event_windows
WHERE is_too_late
