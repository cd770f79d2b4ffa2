-- Uses: build_invoices
FROM build_invoices
