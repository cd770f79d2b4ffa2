WITH stored AS (
    FROM usage_aggregates WHERE window_start >= '2024-01-18' AND window_start < '2024-01-22'
), children AS (
    SELECT tenant_id, event_type,
        if(window_duration = '1 minute', '1 hour', '1 day') AS window_duration,
        date_trunc(if(window_duration = '1 minute', 'hour', 'day'), window_start) AS window_start,
        count(*) AS windows, sum(event_count)::BIGINT AS events
    FROM stored WHERE stored.window_duration <> '1 day'
    GROUP BY 1, 2, 3, 4
)
SELECT tenant_id, event_type, window_duration, window_start, event_count AS stored_count,
    coalesce(windows, 0) AS child_windows, coalesce(events, 0) AS child_count, CASE
        WHEN stored_count IS NULL THEN 'missing_parent'
        WHEN child_count < stored_count THEN 'children_short'
        WHEN child_count > stored_count THEN 'children_exceed'
    END AS finding
FROM (FROM stored WHERE window_duration <> '1 minute')
FULL JOIN children USING (tenant_id, event_type, window_duration, window_start)
WHERE finding IS NOT NULL
