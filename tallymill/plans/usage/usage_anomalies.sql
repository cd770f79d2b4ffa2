-- Uses: stored_days
WITH days AS (
    FROM stored_days WHERE isfinite(total_quantity)
), compared AS (
    SELECT tenant_id, event_type, d.window_start, d.total_quantity,
        count(*)::INTEGER AS history_days,
        list_sort(list(h.total_quantity))[(count(*) + 1) // 2] AS median_quantity
    FROM days d JOIN days h USING (tenant_id, event_type)
    WHERE d.window_start::DATE - h.window_start::DATE BETWEEN 1 AND 28
    GROUP BY 1, 2, 3, 4
)
SELECT *, total_quantity / median_quantity AS ratio
FROM compared
WHERE history_days >= 7 AND median_quantity > 0 AND total_quantity > 8 * median_quantity
