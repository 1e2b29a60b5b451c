"""Orders and their lines: returns per customer."""
