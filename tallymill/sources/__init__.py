"""Readers and writers: Parquet tables, the event log, SQL databases and streaming sources."""
