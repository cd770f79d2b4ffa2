-- Uses: stored_days
WITH days AS (
    SELECT *, window_start >= '2024-01-01' AND window_end <= '2024-01-20 12:00:00' AS is_current,
        window_start >= '2023-12-01' AND window_end <= '2023-12-20 12:00:00' AS is_previous
    FROM stored_days WHERE amount IS NOT NULL
), totals AS (
    SELECT tenant_id, event_type, count(*) FILTER (is_current) AS usage_days,
        coalesce(sum(event_count) FILTER (is_current), 0)::BIGINT AS event_count,
        coalesce(sum(amount) FILTER (is_current), 0)::VARCHAR::DOUBLE AS total_quantity,
        coalesce(sum(amount) FILTER (is_previous), 0)::VARCHAR::DOUBLE AS previous_quantity
    FROM days WHERE is_current OR is_previous
    GROUP BY 1, 2
)
SELECT *, if(previous_quantity > 0, total_quantity / previous_quantity, NULL) AS quantity_ratio
FROM totals
