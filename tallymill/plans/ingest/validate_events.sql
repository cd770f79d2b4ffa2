-- Uses: submitted_events
SELECT * FROM (
    SELECT seq, unnest([
        CASE WHEN NOT decoded THEN 'invalid_body' END,
        CASE WHEN decoded AND event_id IS NULL THEN 'missing_event_id' END,
        CASE WHEN decoded AND tenant_id IS NULL THEN 'missing_tenant_id' END,
        CASE WHEN decoded AND event_type IS NULL THEN 'missing_type' END,
        CASE WHEN occurred_at > ingested_at + INTERVAL 5 MINUTE THEN 'future_timestamp' END
    ]) AS reason, tenant_id
    FROM submitted_events
)
WHERE reason IS NOT NULL
