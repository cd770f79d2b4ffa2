-- Uses: closing_drafts
SELECT tenant_id,
    (SELECT coalesce(max(id), 0) FROM invoices) + row_number() OVER (ORDER BY tenant_id) AS id,
    * EXCLUDE (tenant_id)
FROM closing_drafts
