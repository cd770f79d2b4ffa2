"""Streaming monitors, run over a replay of historical data."""
