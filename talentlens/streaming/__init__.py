"""Continuous versions of the export load, request scoring and request monitoring."""
