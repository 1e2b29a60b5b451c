"""Warehouse customers over JDBC: extract, re-key, stage and load."""
