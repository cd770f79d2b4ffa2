-- Uses: judged_submissions
SELECT d.seq, d.accepted_seq, d.tenant_id, d.event_id,
    d.event_type <> a.event_type AS type_differs,
    d.quantity <> a.quantity AS quantity_differs,
    d.resource_id IS DISTINCT FROM a.resource_id AS resource_differs,
    d.quantity, a.quantity AS accepted_quantity
FROM judged_submissions d JOIN judged_submissions a ON a.seq = d.accepted_seq
WHERE d.outcome = 'duplicate' AND (type_differs OR quantity_differs OR resource_differs)
