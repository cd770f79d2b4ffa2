-- The running month's days after all updates, with every plan version.
-- Uses: upsert_aggregates, seated_plans
SELECT *, total_quantity AS quantity
FROM upsert_aggregates JOIN seated_plans USING (tenant_id, event_type)
WHERE window_duration = '1 day' AND window_start >= '2024-01-01' AND window_start < '2024-02-01'
