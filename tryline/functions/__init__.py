"""Column expressions: surrogate keys, calendar parts and scoring rules."""
