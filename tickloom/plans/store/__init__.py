"""Maintenance jobs and data quality checks for stored ticks."""
