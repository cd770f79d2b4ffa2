-- Each submission with its outcome, following each id's accepted arrivals one by one.
-- Uses: submitted_events
WITH RECURSIVE complete AS (
    FROM submitted_events
    WHERE tenant_id IS NOT NULL AND event_id IS NOT NULL AND event_type IS NOT NULL
), claims AS (
    SELECT tenant_id, event_id, min({since: ingested_at, seq: seq}) AS claim
    FROM complete GROUP BY ALL
    UNION ALL
    SELECT tenant_id, event_id, min({since: ingested_at, seq: seq})
    FROM complete JOIN claims USING (tenant_id, event_id)
    WHERE ingested_at >= claim.since + INTERVAL 24 HOUR
    GROUP BY ALL
), held AS (
    SELECT seq, max(claim).seq AS accepted_seq
    FROM complete JOIN claims USING (tenant_id, event_id)
    WHERE claim.since <= ingested_at
    GROUP BY seq
)
SELECT *, CASE
    WHEN NOT decoded THEN 'invalid_body'
    WHEN accepted_seq IS NULL THEN 'missing_field'
    WHEN accepted_seq <> seq THEN 'duplicate'
    ELSE 'accepted'
END AS outcome
FROM submitted_events LEFT JOIN held USING (seq)
