-- Uses: last_updates
SELECT tenant_id, event_type, window_duration, window_start,
    coalesce(a.window_end, u.window_end) AS window_end,
    coalesce(u.total_quantity, a.total_quantity) AS total_quantity,
    coalesce(u.event_count, a.event_count) AS event_count,
    if(u.seq IS NULL, a.updated_at, TIMESTAMPTZ '2024-01-25') AS updated_at
FROM usage_aggregates a
FULL JOIN last_updates u USING (tenant_id, event_type, window_duration, window_start)
