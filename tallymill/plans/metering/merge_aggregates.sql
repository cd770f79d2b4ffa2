-- Uses: logged_events, read_event_log, window_sizes
SELECT tenant_id, event_type, window_duration, window_start, window_end,
    sum(amount)::VARCHAR::DOUBLE AS total_quantity, sum(event_count)::BIGINT AS event_count,
    count(*)::INTEGER AS sources
FROM (
    SELECT tenant_id, event_type, window_duration, window_start, window_end,
        total_quantity::VARCHAR::DECIMAL(38, 9) AS amount, event_count
    FROM usage_aggregates WHERE abs(total_quantity) < 1e19
    UNION ALL
    SELECT tenant_id, event_type, window_duration, time_bucket(span, occurred_at),
        time_bucket(span, occurred_at) + span, sum(amount), count(*)
    FROM (FROM logged_events SEMI JOIN read_event_log USING (seq)), window_sizes
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
