SELECT tenant_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS event_count,
    count(*) FILTER (ingested_at > occurred_at + INTERVAL 30 SECOND) AS delayed_events
FROM (
    SELECT *, date_trunc('minute', ingested_at) - to_minutes(unnest(range(5))) AS window_start
    FROM usage_events
)
GROUP BY 1, 2
HAVING count(*) >= 10
