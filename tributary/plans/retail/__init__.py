"""Retail invoice lines: partitioned loads, keyed corrections and revenue reports."""
