"""Usage reports and audit log extracts."""
