"""User events of a site: who is active, who fell silent, who bought after an error."""
