"""Batch jobs and reports, grouped by subsystem."""
