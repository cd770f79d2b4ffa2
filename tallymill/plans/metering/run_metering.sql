-- Uses: logged_events, window_sizes
WITH clocked AS (
    SELECT *, max(occurred_at) OVER (ORDER BY logged_at, seq) AS clock
    FROM logged_events WHERE amount IS NOT NULL
), metered AS (
    SELECT tenant_id, event_type, window_duration, time_bucket(span, occurred_at) AS window_start,
        time_bucket(span, occurred_at) + span AS window_end,
        sum(amount)::VARCHAR::DOUBLE AS total_quantity, count(*) AS event_count
    FROM clocked, window_sizes
    WHERE clock < time_bucket(span, occurred_at) + span + INTERVAL 330 SECOND
    GROUP BY ALL
)
SELECT *, true AS written FROM metered
UNION ALL
SELECT tenant_id, event_type, window_duration, window_start, window_end, total_quantity,
    event_count, false
FROM usage_aggregates ANTI JOIN metered USING (tenant_id, event_type, window_duration, window_start)
