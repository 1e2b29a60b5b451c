"""Product catalogue: read CSV exports, type them, validate them and report on brands."""
