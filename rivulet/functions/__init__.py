"""Column expressions: tokens, delimited fields, JSON fields, formatting."""
