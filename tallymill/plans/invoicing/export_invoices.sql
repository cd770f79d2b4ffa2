-- Uses: parsed_invoices
SELECT tenant_id, period_start, period_end, if(len(lines) > 0, lines, NULL) AS line_items,
    total_cents, created_at AS generated_at
FROM parsed_invoices
WHERE status = 'finalized' AND lines IS NOT NULL
