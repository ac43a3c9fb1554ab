"""Column expressions: surrogate keys, code decodes, calendar parts, measures and exact ratios."""
