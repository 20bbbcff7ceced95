"""Generic relational operators the plans are written with."""
