"""Batch jobs and reports, grouped by subject."""
