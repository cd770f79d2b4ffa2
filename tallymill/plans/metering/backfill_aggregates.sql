-- Uses: usage_all_windows
SELECT *, TIMESTAMPTZ '2024-01-22 12:00:00' AS updated_at FROM usage_all_windows
WHERE window_start >= '2024-01-15' AND window_start < '2024-01-20'
UNION ALL
SELECT tenant_id, event_type, window_duration, window_start, window_end, total_quantity,
    event_count, updated_at
FROM usage_aggregates
WHERE window_start < '2024-01-15' OR window_start >= '2024-01-20'
