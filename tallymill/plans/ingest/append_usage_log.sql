-- Uses: logged_events
SELECT tenant_id, event_id, event_type, quantity, resource_id, occurred_at,
    logged_at AS ingested_at
FROM logged_events ANTI JOIN usage_events USING (tenant_id, event_id)
QUALIFY row_number() OVER (PARTITION BY tenant_id, event_id ORDER BY logged_at, seq) = 1
