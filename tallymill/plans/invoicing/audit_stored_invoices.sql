-- Uses: parsed_invoices
WITH summed AS (
    SELECT *, if(lines IS NULL, NULL,
        coalesce(list_sum(list_transform(lines, lambda l: l.total_cents)), 0)) AS line_sum
    FROM parsed_invoices
)
SELECT * FROM (
    SELECT id AS invoice_id, unnest([
        CASE WHEN lines IS NULL THEN 'bad_lines' END,
        CASE WHEN line_sum <> total_cents THEN 'total_mismatch' END,
        CASE WHEN period_end <= period_start THEN 'bad_period' END,
        CASE WHEN status NOT IN ('draft', 'finalized', 'void') THEN 'bad_status' END,
        CASE WHEN tenant_id NOT IN (SELECT id FROM tenants) THEN 'unknown_tenant' END
    ]) AS problem, tenant_id, total_cents, try_cast(line_sum AS BIGINT) AS lines_cents
    FROM summed
)
WHERE problem IS NOT NULL
