"""Staging transformations from source tables to typed rows. Row-level steps support streaming."""
