"""Reports over the log of wiki page changes."""
