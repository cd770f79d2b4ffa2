-- Uses: typed_plans
SELECT tenant_id, event_type, effective_at, tier_no::INTEGER AS tier_no, plan_type,
    tiers[tier_no].width AS up_to, coalesce(tiers[tier_no].cents, price) AS price_cents, error
FROM (SELECT *, unnest(range(least(len(tiers), 1), len(tiers) + 1)) AS tier_no FROM typed_plans)
