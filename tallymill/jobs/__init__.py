"""Batch jobs that read and write tables by location. All jobs are safe to rerun."""
