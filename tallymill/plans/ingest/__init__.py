"""Ingestion of request bodies into the event log and the audit table."""
