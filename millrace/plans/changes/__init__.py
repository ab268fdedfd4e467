"""The user changelog and tables maintained incrementally from streams."""
