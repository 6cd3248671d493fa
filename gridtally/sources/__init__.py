"""Readers for landing folders and warehouse tables, and parsers for CSV text."""
