"""Column expressions: dates, platform parsing and join helpers."""
