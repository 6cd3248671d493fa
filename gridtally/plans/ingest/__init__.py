"""Ingestion and export of readings, including validation, conversion and source reconciliation."""
