"""Column expressions: dates, identifiers, names and JSON values."""
