"""Revenue reporting and leakage analysis."""
