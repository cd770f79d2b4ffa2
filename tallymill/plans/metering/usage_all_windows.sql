-- Uses: event_windows
SELECT tenant_id, event_type, window_duration, window_start, window_end,
    sum(amount)::VARCHAR::DOUBLE AS total_quantity, count(*) AS event_count
FROM event_windows
GROUP BY ALL
