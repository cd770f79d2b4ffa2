-- Uses: judged_submissions
SELECT coalesce(tenant_id, '') AS tenant_id, ingested_at::DATE AS ingest_date,
    count(*) AS submitted,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (outcome = 'missing_field') AS missing_field,
    count(*) FILTER (outcome = 'invalid_body') AS invalid_body,
    accepted / submitted AS accepted_share
FROM judged_submissions
GROUP BY 1, 2
