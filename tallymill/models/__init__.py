"""Forecasting and scoring models for usage and invoices."""
