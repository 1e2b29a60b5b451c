"""Reusable DataFrame operators: keyed merge, star joins, top-k and ordered prefixes."""
