"""Counting, matching and buffering with keyed state."""
