"""Maintenance jobs and dashboard views for the keyed serving tables."""
