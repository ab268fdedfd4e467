"""Run Structured Streaming queries and manage state across micro-batches."""
