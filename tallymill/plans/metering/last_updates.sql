-- The last emission of each window that has a whole key.
FROM window_updates
WHERE tenant_id IS NOT NULL AND event_type IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, event_type, window_duration, window_start
    ORDER BY emitted_at DESC, seq DESC
) = 1
