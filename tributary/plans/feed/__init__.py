"""Publish qualifying change-feed events to a message bus, capped and in receive order."""
