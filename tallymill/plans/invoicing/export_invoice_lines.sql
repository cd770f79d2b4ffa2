-- Uses: parsed_invoices
SELECT id AS invoice_id, generate_subscripts(lines, 1)::INTEGER AS line_no, tenant_id,
    date_trunc('month', period_start) AS month_start, unnest(lines, recursive := true)
FROM parsed_invoices
WHERE status = 'finalized'
