"""Atomic Parquet writes and the shared scratch directory for intermediate results."""
