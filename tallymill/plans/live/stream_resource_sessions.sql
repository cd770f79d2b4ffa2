WITH flagged AS (
    SELECT tenant_id, resource_id, occurred_at, coalesce(
        occurred_at > lag(occurred_at) OVER (
            PARTITION BY tenant_id, resource_id ORDER BY occurred_at
        ) + INTERVAL 30 MINUTE, true) AS starts
    FROM usage_events
    WHERE resource_id <> '' AND abs(epoch_us(ingested_at) - epoch_us(occurred_at)) <= 330000000
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (
        PARTITION BY tenant_id, resource_id ORDER BY occurred_at
    ) AS session_no
    FROM flagged
)
SELECT tenant_id, resource_id, min(occurred_at) AS first_at, max(occurred_at) AS last_at,
    count(*) AS event_count
FROM numbered
GROUP BY tenant_id, resource_id, session_no
