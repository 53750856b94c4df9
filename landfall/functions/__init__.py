"""Column expressions: line cleaning, CSV field splitting, number parsing, time."""
