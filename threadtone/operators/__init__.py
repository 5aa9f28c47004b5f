"""Skew-tolerant relational operators that stay distributed when a single key holds much of the data."""
