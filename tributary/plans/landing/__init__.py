"""Incremental file ingestion into a named table, reconciliation and full refresh."""
