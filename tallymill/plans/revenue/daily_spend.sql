-- Uses: price_usage
WITH spent AS (
    SELECT tenant_id, window_start::DATE AS usage_date, sum(total_cents) AS cents FROM price_usage
    WHERE window_start >= '2023-10-01' AND window_start < '2024-01-22'
    GROUP BY 1, 2
), calendar AS (
    SELECT tenant_id, DATE '2023-10-01' + unnest(range(113))::INTEGER AS usage_date
    FROM (SELECT DISTINCT tenant_id FROM spent)
)
SELECT tenant_id, usage_date, coalesce(cents, 0)::BIGINT AS day_cents,
    (sum(coalesce(cents, 0)) OVER (
        PARTITION BY tenant_id, date_trunc('month', usage_date) ORDER BY usage_date
    ))::BIGINT AS month_to_date_cents,
    (sum(coalesce(cents, 0)) OVER (
        PARTITION BY tenant_id ORDER BY usage_date ROWS 6 PRECEDING
    ))::BIGINT AS trailing_week_cents
FROM calendar LEFT JOIN spent USING (tenant_id, usage_date)
