-- The day totals as metering has left them at each noon that follows a committed record.
-- Uses: logged_events
WITH noons AS (
    SELECT DISTINCT date_trunc('day', logged_at - INTERVAL 12 HOUR) + INTERVAL 36 HOUR AS as_of
    FROM event_log WHERE committed
), clocked AS (
    SELECT *, date_trunc('day', occurred_at) AS window_start,
        max(occurred_at) OVER (ORDER BY logged_at, seq) AS clock
    FROM logged_events WHERE amount IS NOT NULL
), metered AS (
    SELECT as_of, tenant_id, event_type, window_start, sum(amount)::VARCHAR::DOUBLE AS quantity,
        count(*) AS event_count
    FROM clocked JOIN noons ON logged_at < as_of
    WHERE clock < window_start + INTERVAL 24 HOUR + INTERVAL 330 SECOND
    GROUP BY 1, 2, 3, 4
), stored AS (
    SELECT as_of, tenant_id, event_type, window_start, total_quantity, event_count
    FROM usage_aggregates, noons WHERE window_duration = '1 day'
)
FROM noons LEFT JOIN (
    FROM metered
    UNION ALL
    FROM stored ANTI JOIN metered USING (as_of, tenant_id, event_type, window_start)
) USING (as_of)
