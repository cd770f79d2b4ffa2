"""Sketches, forecasts and model scores."""
