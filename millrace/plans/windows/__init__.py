"""Tumbling windows over order lines and behaviour records."""
