"""Sensor readings: JSON stream into a table, running, hourly and watermarked counts, audits."""
