WITH hours AS (
    FROM usage_aggregates
    WHERE window_duration = '1 hour' AND abs(total_quantity) < 1e19
        AND window_start >= '2024-01-08' AND window_start < '2024-01-22'
), grid AS (
    SELECT tenant_id, event_type,
        TIMESTAMPTZ '2024-01-08' + to_hours(unnest(range(336))) AS window_start
    FROM (SELECT DISTINCT tenant_id, event_type FROM hours)
)
SELECT tenant_id, event_type, count(total_quantity) AS active_hours,
    list_sort(list(coalesce(total_quantity, 0)))[320] AS p95_quantity,
    max(coalesce(total_quantity, 0)) AS peak_quantity,
    first(window_start ORDER BY coalesce(total_quantity, 0) DESC, window_start) AS peak_hour
FROM grid LEFT JOIN hours USING (tenant_id, event_type, window_start)
GROUP BY 1, 2
