"""Column expressions for text, timestamps, labels, identifiers and JSON."""
