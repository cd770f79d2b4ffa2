-- The day totals of the accepted submissions that were not too late, with every plan version.
-- Uses: judged_submissions, seated_plans
WITH clocked AS (
    SELECT *, date_trunc('day', occurred_at) AS window_start,
        max(occurred_at) OVER (ORDER BY ingested_at, seq) AS clock
    FROM judged_submissions WHERE outcome = 'accepted' AND abs(quantity) < 1e19
), days AS (
    SELECT tenant_id, event_type, window_start,
        sum(quantity::VARCHAR::DECIMAL(38, 9))::VARCHAR::DOUBLE AS quantity
    FROM clocked WHERE clock < window_start + INTERVAL 24 HOUR + INTERVAL 330 SECOND
    GROUP BY 1, 2, 3
)
FROM days JOIN seated_plans USING (tenant_id, event_type)
