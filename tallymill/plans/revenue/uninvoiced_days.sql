-- Uses: price_usage
SELECT tenant_id, window_start, count(*) AS line_count, sum(total_cents)::BIGINT AS total_cents,
    window_start::DATE = last_day(window_start::DATE) AS is_month_end
FROM price_usage p
WHERE window_end <= '2024-01-01' AND NOT EXISTS (
    FROM invoices i
    WHERE i.tenant_id = p.tenant_id AND status IN ('draft', 'finalized')
        AND period_start <= window_start AND period_end >= window_end
)
GROUP BY 1, 2
