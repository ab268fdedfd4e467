"""End-to-end jobs for the shop's data, from sources to sinks.

A streaming job takes its sources, its output locations and a ``Run``, which configures the
checkpoint location and when to stop. A source is a Parquet feed path or any ``Feed``.
"""
