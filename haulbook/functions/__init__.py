"""Column expressions for parsing dirty cell values, exact arithmetic, periods and place names."""
