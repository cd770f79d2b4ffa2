-- Both totals of each lossy day under every plan version; the counted one has `factor` -1.
-- Uses: lossy_days, seated_plans
SELECT *, unnest([full_quantity, counted_quantity]) AS quantity, unnest([1, -1]) AS factor
FROM lossy_days LEFT JOIN seated_plans USING (tenant_id, event_type)
