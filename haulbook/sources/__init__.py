"""Readers for source tables, sheets and rule lists, and writers for result tables."""
