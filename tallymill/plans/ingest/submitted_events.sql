-- Each submission with its decoded fields and defaults.
-- Uses: decoded_texts
SELECT s.seq, ingested_at, d.seq IS NOT NULL AS decoded,
    tenant_id, event_id, event_type, quantity, resource_id,
    CASE WHEN d.seq IS NOT NULL THEN coalesce(occurred_at, ingested_at) END AS occurred_at, tags
FROM submissions s
LEFT JOIN (FROM decoded_texts WHERE source = 'submissions') d ON d.seq = s.seq
