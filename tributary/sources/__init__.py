"""Readers and writers: files, catalog tables and remote databases over JDBC."""
