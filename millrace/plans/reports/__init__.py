"""Feed health and traffic reports."""
