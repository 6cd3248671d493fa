"""Persisted tables that handle duplicate, revised and late-arriving data, and change audits."""
