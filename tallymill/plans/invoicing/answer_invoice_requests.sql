-- Uses: price_usage
WITH requests AS (SELECT DISTINCT * FROM invoice_requests)
SELECT request_id, r.tenant_id, 200 AS status, date_trunc('month', requested_at) AS period_start,
    requested_at AS period_end, count(total_cents) AS line_count,
    coalesce(sum(total_cents), 0)::BIGINT AS total_cents
FROM requests r
LEFT JOIN price_usage p ON p.tenant_id = r.tenant_id
    AND window_start >= date_trunc('month', requested_at) AND window_end <= requested_at
WHERE r.tenant_id <> ''
GROUP BY request_id, r.tenant_id, requested_at
UNION ALL
SELECT request_id, tenant_id, 400, NULL, NULL, NULL, NULL
FROM requests WHERE coalesce(tenant_id, '') = ''
