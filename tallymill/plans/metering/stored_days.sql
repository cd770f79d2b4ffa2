-- The stored day windows. `amount` is the total at nine decimals, or null if it is absurd.
SELECT *, date_trunc('month', window_start) AS month_start,
    CASE WHEN abs(total_quantity) < 1e19 THEN total_quantity::VARCHAR::DECIMAL(38, 9) END AS amount
FROM usage_aggregates
WHERE window_duration = '1 day'
