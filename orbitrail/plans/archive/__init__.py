"""Maintenance jobs and data quality audits for the hourly archive."""
