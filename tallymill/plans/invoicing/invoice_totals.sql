-- Uses: invoice_lines
SELECT tenant_id, count(*) AS line_count, sum(total_cents)::BIGINT AS total_cents
FROM invoice_lines
GROUP BY tenant_id
