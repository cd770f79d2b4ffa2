-- Uses: stored_days
WITH days AS (
    SELECT tenant_id, event_type, window_start::DATE - DATE '2024-01-21' AS x, total_quantity
    FROM stored_days
    WHERE amount IS NOT NULL AND window_start >= '2023-10-01' AND window_start < '2024-01-22'
), grid AS (
    SELECT tenant_id, event_type, unnest(range(min(x), 1)) AS x
    FROM days GROUP BY 1, 2 HAVING count(*) >= 7
), fits AS (
    SELECT tenant_id, event_type, count(*)::INTEGER AS series_days,
        avg(coalesce(total_quantity, 0)) AS mean,
        regr_slope(coalesce(total_quantity, 0), x) AS slope,
        regr_intercept(coalesce(total_quantity, 0), x) AS at_end
    FROM grid LEFT JOIN days USING (tenant_id, event_type, x)
    GROUP BY 1, 2
)
SELECT tenant_id, event_type, series_days,
    if(abs(mean) < 1e-9, 0, mean) AS mean_quantity,
    if(abs(slope) < 1e-9, 0, slope) AS slope_per_day,
    if(abs(at_end) < 1e-9, 0, at_end) AS fitted_last
FROM fits
