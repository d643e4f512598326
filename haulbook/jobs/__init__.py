"""Batch jobs that write their results to storage, by default in a new shared scratch folder."""
