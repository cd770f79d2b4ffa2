"""Building, storing and validating invoices."""
