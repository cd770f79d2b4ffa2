-- Uses: judged_submissions
SELECT a.seq, a.tenant_id, a.event_id, a.ingested_at AS accepted_at, count(d.seq) AS retries,
    coalesce(max(d.ingested_at), a.ingested_at) AS last_sent_at
FROM judged_submissions a
LEFT JOIN judged_submissions d ON d.accepted_seq = a.seq AND d.outcome = 'duplicate'
WHERE a.outcome = 'accepted'
GROUP BY 1, 2, 3, 4
