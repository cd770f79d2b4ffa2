-- Uses: judged_submissions
SELECT seq, tenant_id AS record_key, event_id, event_type, quantity, occurred_at, resource_id,
    CASE WHEN len(tags) > 0
        THEN array_to_string(list_transform(tags, lambda t: t.name || '=' || t.text), ',')
    END AS tags
FROM judged_submissions
WHERE outcome = 'accepted'
