-- Uses: event_windows
WITH running AS (
    SELECT tenant_id, event_type, window_duration, window_start,
        (count(*) FILTER (is_late) OVER arrived)::INTEGER AS emission,
        (sum(amount) OVER arrived)::VARCHAR::DOUBLE AS total_quantity,
        count(*) OVER arrived AS event_count,
        lead(id) OVER arrived IS NULL AS is_final
    FROM event_windows
    WHERE NOT is_too_late
    WINDOW arrived AS (
        PARTITION BY tenant_id, event_type, window_duration, window_start ORDER BY ingested_at, id
    )
)
FROM running
QUALIFY event_count = max(event_count) OVER (
    PARTITION BY tenant_id, event_type, window_duration, window_start, emission
)
