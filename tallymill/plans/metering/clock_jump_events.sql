-- Uses: late_events
SELECT e.id, e.tenant_id, e.occurred_at, e.ingested_at,
    count(*) FILTER (window_duration = '1 minute') AS late_for_minute,
    count(*) FILTER (window_duration = '1 hour') AS late_for_hour,
    count(*) FILTER (window_duration = '1 day') AS late_for_day,
    count(DISTINCT l.tenant_id) AS tenants_affected
FROM audited_events e LEFT JOIN late_events l ON l.seen_until = e.occurred_at
WHERE (e.seen_until IS NULL OR e.occurred_at > e.seen_until)
    AND e.occurred_at > e.ingested_at + INTERVAL 30 SECOND
GROUP BY ALL
