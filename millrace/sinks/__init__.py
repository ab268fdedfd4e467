"""Output sinks. Each takes a batch tag to make writes idempotent, so that a retried batch is
stored only once."""
