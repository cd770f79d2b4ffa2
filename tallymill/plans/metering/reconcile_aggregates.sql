-- Uses: usage_by_day, stored_days
SELECT tenant_id, event_type, window_start, CASE
        WHEN s.event_count IS NULL THEN 'not_stored'
        WHEN a.event_count IS NULL THEN 'not_audited'
        WHEN s.event_count <> a.event_count THEN 'count_differs'
        WHEN isnan(s.total_quantity) OR abs(s.total_quantity - a.total_quantity) > 5e-7
            THEN 'quantity_differs'
    END AS finding,
    s.event_count AS stored_count, a.event_count AS audit_count,
    s.total_quantity AS stored_quantity, a.total_quantity AS audit_quantity
FROM stored_days s FULL JOIN usage_by_day a USING (tenant_id, event_type, window_start)
WHERE window_start >= '2023-12-01' AND window_start < '2024-01-22' AND finding IS NOT NULL
