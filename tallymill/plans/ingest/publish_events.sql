-- JSON has no NaN or infinities, so an event with such a quantity is quarantined.
SELECT id AS seq, tenant_id AS record_key, nullif(event_id, '') AS event_id,
    nullif(event_type, '') AS event_type, quantity, occurred_at,
    nullif(resource_id, '') AS resource_id, ingested_at AS logged_at
FROM usage_events
WHERE isfinite(quantity)
