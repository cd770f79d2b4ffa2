"""Reports on ingest quality, usage, revenue and stored invoices."""
