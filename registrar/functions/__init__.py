"""Column-level helpers: exact ratios, grade parsing, clock times, patterns."""
