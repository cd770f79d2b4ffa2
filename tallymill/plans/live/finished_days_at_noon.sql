-- Each noon's finished days of its month, with every plan version.
-- Uses: days_at_noon, seated_plans
FROM days_at_noon JOIN seated_plans USING (tenant_id, event_type)
WHERE window_start >= date_trunc('month', as_of) AND window_start + INTERVAL 24 HOUR <= as_of
