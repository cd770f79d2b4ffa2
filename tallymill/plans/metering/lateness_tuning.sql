-- Uses: event_windows
WITH choices AS (
    SELECT window_duration, unnest([0, 60, 300, 1800, 3600, 21600, 86400]) AS lateness_seconds
    FROM window_sizes
)
SELECT c.window_duration, lateness_seconds, count(id) AS lost_events,
    count(DISTINCT tenant_id) AS tenants_affected,
    count(id) / (SELECT greatest(count(*), 1) FROM audited_events) AS lost_share
FROM choices c
LEFT JOIN event_windows e ON e.window_duration = c.window_duration
    AND epoch_us(seen_until) - epoch_us(window_end) >= (30 + lateness_seconds::BIGINT) * 1000000
GROUP BY 1, 2
