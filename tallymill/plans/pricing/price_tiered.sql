-- Uses: priced_days
WITH RECURSIVE steps AS (
    SELECT tenant_id, event_type, window_start, effective_at, tiers, 1 AS n, quantity AS remaining
    FROM priced_days WHERE plan_type = 'tiered' AND total_cents IS NOT NULL
    UNION ALL
    SELECT * REPLACE (n + 1 AS n, remaining - least(remaining, tiers[n].width) AS remaining)
    FROM steps WHERE remaining > 0 AND n <= len(tiers)
)
SELECT tenant_id, event_type, window_start, effective_at, if(n > len(tiers), 0, n) AS tier_no,
    least(remaining, tiers[n].width) AS tier_quantity,
    coalesce(tiers[n].cents, 0) AS price_cents,
    (trunc(tier_quantity)::HUGEINT * price_cents)::BIGINT AS tier_cents
FROM steps
WHERE remaining > 0
