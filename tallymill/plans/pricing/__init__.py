"""Pricing plans, usage charges and pricing analysis."""
