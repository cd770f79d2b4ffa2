-- Uses: logged_events, window_sizes
SELECT tenant_id, event_type, window_duration, time_bucket(span, occurred_at) AS window_start,
    time_bucket(span, occurred_at) + span AS window_end,
    sum(amount)::VARCHAR::DOUBLE AS total_quantity, count(*) AS event_count
FROM (
    SELECT *, max(occurred_at) OVER (ORDER BY logged_at, seq) AS clock,
        max(occurred_at) OVER () AS last_clock
    FROM logged_events WHERE amount IS NOT NULL
), window_sizes
WHERE clock < window_end + INTERVAL 30 SECOND AND last_clock >= window_end + INTERVAL 30 SECOND
GROUP BY 1, 2, 3, 4, 5
