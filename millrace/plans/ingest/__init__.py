"""The hourly behavior table: ingestion, partition commits, rebuilds and reads."""
