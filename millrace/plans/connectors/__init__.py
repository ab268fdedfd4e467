"""Reading and writing topics and files."""
