-- Uses: decoded_texts, judged_submissions
SELECT seq, tenant_id, event_id, quantity, coalesce(d.occurred_at, ingested_at) AS occurred_at,
    quantity_defaulted, d.occurred_at IS NULL AS time_defaulted
FROM submissions JOIN (FROM decoded_texts WHERE source = 'submissions') d USING (seq)
WHERE (quantity_defaulted OR time_defaulted)
    AND seq IN (SELECT seq FROM judged_submissions WHERE outcome = 'accepted')
