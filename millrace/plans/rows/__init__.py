"""Row-level parsing, mapping and routing."""
