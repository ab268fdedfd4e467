"""Unbounded, retracting, windowed, interval and as-of joins."""
