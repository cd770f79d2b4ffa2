"""Tests for the tallymill package."""
