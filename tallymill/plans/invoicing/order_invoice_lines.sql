-- Uses: invoice_lines
SELECT *, row_number() OVER invoice AS line_no,
    (sum(total_cents) OVER invoice)::BIGINT AS running_cents
FROM invoice_lines
WINDOW invoice AS (PARTITION BY tenant_id ORDER BY window_start, description, effective_at)
