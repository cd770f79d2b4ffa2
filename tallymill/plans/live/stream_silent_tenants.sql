SELECT tenant_id, ingested_at AS silent_since,
    lead(ingested_at) OVER (PARTITION BY tenant_id ORDER BY ingested_at) AS resumed_at
FROM usage_events
QUALIFY coalesce(resumed_at, max(ingested_at) OVER ()) >= silent_since + INTERVAL 48 HOUR
