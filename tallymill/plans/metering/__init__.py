"""Windowed aggregation, late data and maintenance of stored aggregates."""
