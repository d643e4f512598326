"""Transformations from staged DataFrames to report tables. Sums remain exact decimals."""
